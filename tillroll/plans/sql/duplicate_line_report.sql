SELECT invoice_no, stock_code, product_description, quantity, invoice_date, unit_price, customer_id, country,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM raw_current
GROUP BY invoice_no, stock_code, product_description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) >= 2
