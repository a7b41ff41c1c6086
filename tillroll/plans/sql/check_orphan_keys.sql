SELECT 'fact_sales' AS child_table, 'stock_code' AS child_column, CAST(stock_code AS VARCHAR) AS value, count(*) AS lines
FROM stg c WHERE stock_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.stock_code = c.stock_code) GROUP BY 3
UNION ALL
SELECT 'fact_sales_star', 'stock_code', CAST(stock_code AS VARCHAR), count(*)
FROM star c WHERE stock_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.stock_code = c.stock_code) GROUP BY 3
UNION ALL
SELECT 'fact_sales', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM stg c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id) GROUP BY 3
UNION ALL
SELECT 'fact_sales_star', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM star c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id) GROUP BY 3
UNION ALL
SELECT 'fact_sales_star', 'invoice_no', CAST(invoice_no AS VARCHAR), count(*)
FROM star c WHERE invoice_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_invoice p WHERE p.invoice_no = c.invoice_no) GROUP BY 3
UNION ALL
SELECT 'fact_sales_star', 'sales_date', CAST(sales_date AS VARCHAR), count(*)
FROM star c WHERE sales_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_day = c.sales_date) GROUP BY 3
