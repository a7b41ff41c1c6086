, s AS (
  SELECT c.category, c.stock_code IS NOT NULL AND v.line_amount IS NOT NULL AS costed,
         strftime(v.sales_date, '%Y-%m') AS year_month, v.quantity, v.line_amount,
         CAST(v.quantity AS DECIMAL(18,0)) * c.unit_cost AS line_cost
  FROM valid v ASOF LEFT JOIN product_costs c ON v.stock_code = c.stock_code AND v.sales_date >= c.valid_from
),
t AS (
  SELECT category, year_month, CAST(sum(quantity) AS BIGINT) AS units, sum(line_amount) AS revenue,
         sum(line_amount) FILTER (costed) AS costed_revenue, sum(line_cost) FILTER (costed) AS cost
  FROM s GROUP BY 1, 2
)
SELECT *, costed_revenue - cost AS margin,
       CAST(costed_revenue - cost AS DOUBLE) / nullif(CAST(costed_revenue AS DOUBLE), 0) AS margin_rate
FROM t
