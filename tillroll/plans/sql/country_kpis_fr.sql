, k AS (
  SELECT country, count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
         CAST(sum(quantity) AS BIGINT) AS units, sum(line_amount) AS revenue
  FROM valid GROUP BY country
)
SELECT k.country, c.country_fr, c.iso_code, c.in_eu, k.orders, k.customers, k.units, k.revenue
FROM k LEFT JOIN country_names c ON c.country_name = k.country
