, v AS (
  SELECT i.country, s.stock_code, sum(s.line_amount) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units
  FROM valid s LEFT JOIN dim_invoice i ON s.invoice_no = i.invoice_no GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, stock_code) AS rk FROM v
)
SELECT country, CAST(rk AS INTEGER) AS rank, stock_code, revenue, units FROM r WHERE rk <= 10
