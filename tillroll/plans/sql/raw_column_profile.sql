SELECT 'invoice_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_no IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(invoice_no, ' ') = '') AS blanks, count(DISTINCT invoice_no) AS distinct_values,
       min(invoice_no) AS min_value, max(invoice_no) AS max_value FROM retail_lines
UNION ALL SELECT 'stock_code', count(*), count(*) FILTER (WHERE stock_code IS NULL), count(*) FILTER (WHERE trim(stock_code, ' ') = ''),
       count(DISTINCT stock_code), min(stock_code), max(stock_code) FROM retail_lines
UNION ALL SELECT 'product_description', count(*), count(*) FILTER (WHERE product_description IS NULL), count(*) FILTER (WHERE trim(product_description, ' ') = ''),
       count(DISTINCT product_description), min(product_description), max(product_description) FROM retail_lines
UNION ALL SELECT 'country', count(*), count(*) FILTER (WHERE country IS NULL), count(*) FILTER (WHERE trim(country, ' ') = ''),
       count(DISTINCT country), min(country), max(country) FROM retail_lines
UNION ALL SELECT 'quantity', count(*), count(*) FILTER (WHERE quantity IS NULL), 0, count(DISTINCT quantity),
       CAST(min(quantity) AS VARCHAR), CAST(max(quantity) AS VARCHAR) FROM retail_lines
UNION ALL SELECT 'unit_price', count(*), count(*) FILTER (WHERE unit_price IS NULL), 0, count(DISTINCT unit_price),
       CAST(min(unit_price) AS VARCHAR), CAST(max(unit_price) AS VARCHAR) FROM retail_lines
UNION ALL SELECT 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL), 0, count(DISTINCT customer_id),
       CAST(min(customer_id) AS VARCHAR), CAST(max(customer_id) AS VARCHAR) FROM retail_lines
UNION ALL SELECT 'invoice_date', count(*), count(*) FILTER (WHERE invoice_date IS NULL), 0, count(DISTINCT invoice_date),
       strftime(min(invoice_date), '%Y-%m-%d %H:%M:%S'), strftime(max(invoice_date), '%Y-%m-%d %H:%M:%S') FROM retail_lines
