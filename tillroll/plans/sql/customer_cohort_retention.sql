, first AS (SELECT customer_id, date_trunc('month', min(sales_date)) AS cohort FROM valid GROUP BY 1),
act AS (SELECT DISTINCT customer_id, date_trunc('month', sales_date) AS m FROM valid),
per AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS month_offset, count(*) AS active_customers
  FROM act a JOIN first f USING (customer_id) GROUP BY 1, 2
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT strftime(p.cohort, '%Y-%m') AS cohort_month, p.month_offset, s.cohort_size, p.active_customers,
       CAST(p.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM per p JOIN sizes s USING (cohort)
