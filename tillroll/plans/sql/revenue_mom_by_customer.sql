, m AS (
  SELECT customer_id, strftime(sales_date, '%Y-%m') AS year_month, sum(line_amount) AS revenue
  FROM star GROUP BY 1, 2
),
months AS (SELECT DISTINCT year_month FROM dim_date),
keys AS (
  SELECT customer_id, year_month FROM m
  UNION
  SELECT customer_id, strftime(CAST(year_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') FROM m
)
SELECT k.customer_id, k.year_month, m.revenue,
       p.revenue AS revenue_prev_month,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(coalesce(m.revenue, 0) - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS revenue_mom
FROM keys k
JOIN months mo ON mo.year_month = k.year_month
LEFT JOIN m ON m.customer_id = k.customer_id AND m.year_month = k.year_month
LEFT JOIN m p ON p.customer_id = k.customer_id
             AND p.year_month = strftime(CAST(k.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
