, m AS (
  SELECT invoice_country AS country, year_month, sum(line_amount) AS revenue, count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT stock_code) AS products,
       CAST(sum(line_amount) AS DOUBLE) / nullif(count(DISTINCT invoice_no), 0) AS aov,
       CAST(sum(line_amount) AS DOUBLE) / nullif(sum(quantity), 0) AS asp,
       CAST(sum(line_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer,
       CAST(sum(quantity) AS DOUBLE) / nullif(count(DISTINCT invoice_no), 0) AS units_per_order,
       CAST(nullif(count(DISTINCT CASE WHEN is_cancelled THEN invoice_no END), 0) AS DOUBLE)
         / nullif(count(DISTINCT invoice_no), 0) AS cancellation_rate
  FROM star_country GROUP BY 1, 2
),
months AS (SELECT DISTINCT year_month FROM dim_date),
keys AS (
  SELECT country, year_month FROM m
  UNION
  SELECT country, strftime(CAST(year_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') FROM m
)
SELECT k.country, k.year_month, m.revenue, m.orders, m.customers, m.units, m.products, m.aov, m.asp, m.revenue_per_customer, m.units_per_order, m.cancellation_rate,
       p.revenue AS revenue_prev_month,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(coalesce(m.revenue, 0) - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS revenue_mom
FROM keys k
JOIN months mo ON mo.year_month = k.year_month
LEFT JOIN m ON m.country IS NOT DISTINCT FROM k.country AND m.year_month = k.year_month
LEFT JOIN m p ON p.country IS NOT DISTINCT FROM k.country
             AND p.year_month = strftime(CAST(k.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
