SELECT invoice_no, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(line_amount) AS amount,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, max(customer_id) AS customer_id
FROM stream_stg GROUP BY 1
