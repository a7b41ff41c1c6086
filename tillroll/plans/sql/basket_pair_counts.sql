, b AS (
  SELECT DISTINCT v.invoice_no, v.stock_code
  FROM valid v JOIN dim_products p ON v.stock_code = p.stock_code AND p.is_product
),
n AS (SELECT count(DISTINCT invoice_no) AS baskets FROM b),
pc AS (
  SELECT x.stock_code AS item_a, y.stock_code AS item_b, count(*) AS invoices
  FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
  GROUP BY 1, 2
)
SELECT item_a, item_b, invoices, CAST(invoices AS DOUBLE) / (SELECT baskets FROM n) AS support
FROM pc WHERE invoices >= greatest(2, ceil(0.001 * (SELECT baskets FROM n)))
