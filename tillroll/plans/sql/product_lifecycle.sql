, p AS (
  SELECT stock_code, min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
         count(DISTINCT date_trunc('month', sales_date)) AS active_months
  FROM valid GROUP BY 1
),
a AS (SELECT max(sales_date) AS as_of FROM star)
SELECT stock_code, first_sale_date, last_sale_date, active_months,
       CASE WHEN date_diff('day', last_sale_date, (SELECT as_of FROM a)) > 180 THEN 'discontinued'
            WHEN date_diff('day', first_sale_date, (SELECT as_of FROM a)) <= 90 THEN 'new'
            ELSE 'active' END AS status
FROM p
