, bounds AS (SELECT min(loaded_at) AS lo, max(loaded_at) AS hi FROM retail_lines),
closings AS (
  SELECT unnest(generate_series(date_trunc('month', lo) + INTERVAL 1 MONTH, date_trunc('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS closed_at
  FROM bounds
),
known_loads AS (
  SELECT closed_at, source_file, max(loaded_at) AS loaded_at FROM closings JOIN retail_lines ON loaded_at < closed_at GROUP BY 1, 2
),
sold AS (
  SELECT DISTINCT source_file, sheet_name, row_no, loaded_at, strftime(invoice_date, '%Y-%m') AS year_month,
         trim(invoice_no, ' ') AS invoice_no, quantity, CAST(quantity AS DECIMAL(18,4)) * unit_price AS line_amount
  FROM retail_lines
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND left(trim(invoice_no, ' '), 1) <> 'C'
),
reported AS (
  SELECT year_month, closed_at, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units, sum(line_amount) AS revenue
  FROM known_loads JOIN sold USING (source_file, loaded_at) GROUP BY 1, 2
),
filled AS (
  SELECT m.year_month, c.closed_at, coalesce(r.orders, 0) AS orders, r.units, r.revenue
  FROM (SELECT DISTINCT year_month FROM reported) m CROSS JOIN closings c
  LEFT JOIN reported r ON r.year_month = m.year_month AND r.closed_at = c.closed_at
),
compared AS (
  SELECT *, coalesce(lag(orders) OVER w, 0) AS orders_before, lag(units) OVER w AS units_before, lag(revenue) OVER w AS revenue_before
  FROM filled WINDOW w AS (PARTITION BY year_month ORDER BY closed_at)
)
SELECT year_month, closed_at, orders, units, revenue, coalesce(revenue, 0) - coalesce(revenue_before, 0) AS revenue_change
FROM compared
WHERE orders <> orders_before OR units IS DISTINCT FROM units_before OR revenue IS DISTINCT FROM revenue_before
