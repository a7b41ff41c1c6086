SELECT customer_id, arg_min(loaded_at, (loaded_at, invoice_ts, invoice_no)) AS first_loaded_at,
       arg_min(invoice_no, (loaded_at, invoice_ts, invoice_no)) AS first_invoice_no,
       arg_min(invoice_ts, (loaded_at, invoice_ts, invoice_no)) AS first_invoice_date
FROM stream_valid GROUP BY 1
