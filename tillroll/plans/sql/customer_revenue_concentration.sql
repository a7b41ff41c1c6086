, c AS (SELECT customer_id, revenue FROM kpi_customer WHERE revenue IS NOT NULL),
n AS (SELECT count(*) AS n, sum(revenue) AS total FROM c),
d AS (
  SELECT c.*, CAST(1 + floor(10.0 * (SELECT count(*) FROM c o WHERE o.revenue > c.revenue) / (SELECT n FROM n)) AS INTEGER) AS decile
  FROM c
)
SELECT decile, count(*) AS customers, sum(revenue) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / nullif(CAST((SELECT total FROM n) AS DOUBLE), 0) AS share,
       arg_min(customer_id, (-revenue, customer_id)) AS top_customer_id
FROM d GROUP BY decile
