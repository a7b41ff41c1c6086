, r AS (SELECT stock_code, sum(line_amount) AS revenue FROM valid GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM r WHERE revenue > 0),
p AS (
  SELECT stock_code, revenue,
         CAST(revenue AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) AS share,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC, stock_code ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           / CAST((SELECT total FROM t) AS DOUBLE) AS cum_share
  FROM r WHERE revenue > 0
)
SELECT stock_code, revenue, share, cum_share,
       CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM p
UNION ALL
SELECT stock_code, revenue, NULL, NULL, 'C' FROM r WHERE revenue <= 0 OR revenue IS NULL
