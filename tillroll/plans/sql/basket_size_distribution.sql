, i AS (
  SELECT invoice_no, count(*) AS size, sum(quantity) AS units, sum(line_amount) AS amount, min(sales_date) AS first_date
  FROM valid GROUP BY 1
)
SELECT strftime(first_date, '%Y-%m') AS year_month,
       CASE WHEN size = 1 THEN '1' WHEN size <= 4 THEN '2-4' WHEN size <= 9 THEN '5-9'
            WHEN size <= 19 THEN '10-19' WHEN size <= 49 THEN '20-49' ELSE '50+' END AS size_bucket,
       count(*) AS invoices, avg(CAST(units AS DOUBLE)) AS avg_units, avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM i GROUP BY 1, 2
