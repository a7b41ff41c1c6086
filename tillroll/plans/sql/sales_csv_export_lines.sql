, exported AS (
  SELECT source_file, sheet_name, row_no, trim(invoice_no, ' ') AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code,
         nullif(trim(product_description, ' '), '') AS product_description, CAST(quantity AS INTEGER) AS quantity, unit_price,
         date_trunc('second', invoice_date) AS invoice_date, customer_id, nullif(trim(country, ' '), '') AS country
  FROM raw_current
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND coalesce(abs(unit_price) < 100000000, true)
)
SELECT 1 + row_number() OVER (ORDER BY source_file, sheet_name, row_no) AS line_no, invoice_no, stock_code, product_description, quantity,
       CAST(unit_price AS DECIMAL(12,4)) AS unit_price, invoice_date, customer_id, country AS country_original, country_fr,
       left(invoice_no, 1) = 'C' AS is_cancellation, CASE WHEN left(invoice_no, 1) = 'C' THEN false ELSE quantity < 0 END AS is_return
FROM exported LEFT JOIN country_names ON country_name = country
