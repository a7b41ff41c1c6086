SELECT source_file, sheet_name, row_no, loaded_at, invoice_no, invoice_date, watermark,
       CAST(date_diff('day', CAST(invoice_date AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM stream_classified WHERE is_late
