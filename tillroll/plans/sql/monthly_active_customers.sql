, a AS (SELECT strftime(sales_date, '%Y-%m') AS year_month, count(DISTINCT customer_id) AS active_customers FROM valid GROUP BY 1),
b AS (SELECT strftime(sales_date, '%Y-%m') AS year_month, count(DISTINCT customer_id) AS customers_any_line FROM star GROUP BY 1),
c AS (SELECT strftime(invoice_day, '%Y-%m') AS year_month, count(DISTINCT invoice_no) AS anonymous_orders
      FROM stg WHERE customer_id IS NULL AND invoice_day IS NOT NULL GROUP BY 1),
m AS (SELECT year_month FROM a UNION SELECT year_month FROM b UNION SELECT year_month FROM c)
SELECT m.year_month, coalesce(a.active_customers, 0) AS active_customers,
       coalesce(b.customers_any_line, 0) AS customers_any_line, coalesce(c.anonymous_orders, 0) AS anonymous_orders
FROM m LEFT JOIN a USING (year_month) LEFT JOIN b USING (year_month) LEFT JOIN c USING (year_month)
