, k AS (SELECT sales_date, CAST(revenue AS DOUBLE) AS revenue FROM kpi_daily WHERE revenue IS NOT NULL),
s AS (
  SELECT k.sales_date, k.revenue,
         (SELECT count(*) FROM k b WHERE b.sales_date BETWEEN k.sales_date - INTERVAL 28 DAY AND k.sales_date - INTERVAL 1 DAY) AS n,
         (SELECT avg(b.revenue) FROM k b WHERE b.sales_date BETWEEN k.sales_date - INTERVAL 28 DAY AND k.sales_date - INTERVAL 1 DAY) AS baseline_mean,
         (SELECT stddev_pop(b.revenue) FROM k b WHERE b.sales_date BETWEEN k.sales_date - INTERVAL 28 DAY AND k.sales_date - INTERVAL 1 DAY) AS baseline_std
  FROM k
)
SELECT sales_date, revenue, baseline_mean, baseline_std,
       CASE WHEN baseline_std = 0 THEN NULL ELSE (revenue - baseline_mean) / baseline_std END AS z_score,
       coalesce(abs(CASE WHEN baseline_std = 0 THEN NULL ELSE (revenue - baseline_mean) / baseline_std END) > 3, false) AS is_anomaly
FROM s WHERE n >= 7
