SELECT date_trunc('hour', invoice_ts) AS window_start, country, count(*) AS lines, sum(line_amount) AS revenue
FROM stream_stg
WHERE invoice_ts IS NOT NULL AND quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)
GROUP BY 1, 2
