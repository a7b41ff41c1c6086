SELECT invoice_no, invoice_day, invoice_ts, customer_id, stock_code, country, quantity, unit_price, line_amount FROM stg
