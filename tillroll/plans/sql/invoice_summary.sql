SELECT invoice_no, max(customer_id) AS customer_id, min(invoice_ts) AS invoice_ts, count(*) AS lines,
       count(DISTINCT stock_code) AS products, CAST(sum(quantity) AS BIGINT) AS units, sum(line_amount) AS amount,
       left(invoice_no, 1) = 'C' AS is_cancelled, coalesce(bool_or(quantity < 0), false) AS has_negative_line
FROM stg GROUP BY invoice_no
