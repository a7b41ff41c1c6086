, d AS (SELECT DISTINCT customer_id, sales_date FROM valid),
g AS (SELECT customer_id, sales_date,
             date_diff('day', lag(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date), sales_date) AS gap
      FROM d)
SELECT customer_id, count(*) AS purchase_days,
       CAST(date_diff('day', min(sales_date), max(sales_date)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
