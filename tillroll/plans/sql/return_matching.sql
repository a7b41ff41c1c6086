, k AS (SELECT * FROM stg WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
r AS (SELECT invoice_no, customer_id, stock_code, invoice_ts, quantity FROM k WHERE quantity < 0),
p AS (SELECT customer_id, stock_code, invoice_ts, invoice_no FROM k
      WHERE quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)),
best AS (
  SELECT r.invoice_no, r.customer_id, r.stock_code, r.invoice_ts, r.quantity,
         (SELECT arg_max(p.invoice_no, (p.invoice_ts, p.invoice_no)) FROM p
          WHERE p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.invoice_ts <= r.invoice_ts) AS mi,
         (SELECT max(p.invoice_ts) FROM p
          WHERE p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.invoice_ts <= r.invoice_ts) AS mt
  FROM r
)
SELECT invoice_no, customer_id, stock_code, invoice_ts, CAST(-quantity AS INTEGER) AS returned_units,
       mi AS matched_invoice_no, mt AS matched_ts,
       CAST(date_diff('day', CAST(mt AS DATE), CAST(invoice_ts AS DATE)) AS INTEGER) AS days_since_purchase
FROM best
