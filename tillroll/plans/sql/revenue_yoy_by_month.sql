, m AS (SELECT strftime(sales_date, '%Y-%m') AS year_month, sum(line_amount) AS revenue FROM star GROUP BY 1),
months AS (SELECT DISTINCT year_month FROM dim_date)
SELECT mo.year_month, m.revenue, p.revenue AS revenue_prev_year,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(coalesce(m.revenue, 0) - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS revenue_yoy
FROM months mo
LEFT JOIN m ON m.year_month = mo.year_month
LEFT JOIN m p ON p.year_month = strftime(CAST(mo.year_month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
