SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'stock_code', CAST(stock_code AS VARCHAR), count(*)
FROM dim_products WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING count(*) > 1
UNION ALL SELECT 'dim_invoice', 'invoice_no', CAST(invoice_no AS VARCHAR), count(*)
FROM dim_invoice WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1
UNION ALL SELECT 'kpi_daily', 'sales_date', CAST(sales_date AS VARCHAR), count(*)
FROM kpi_daily WHERE sales_date IS NOT NULL GROUP BY sales_date HAVING count(*) > 1
UNION ALL SELECT 'kpi_product', 'stock_code', CAST(stock_code AS VARCHAR), count(*)
FROM kpi_product WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING count(*) > 1
UNION ALL SELECT 'kpi_customer', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM kpi_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
