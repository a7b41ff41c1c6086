, fact_sales AS (SELECT * FROM stg),
fact_sales_star AS (SELECT * FROM star),
tests AS (
  SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check",
         (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS failures
  UNION ALL SELECT 'dim_products', 'stock_code', 'not_null', (SELECT count(*) FROM dim_products WHERE stock_code IS NULL)
  UNION ALL SELECT 'dim_products', 'product_description', 'not_null', (SELECT count(*) FROM dim_products WHERE product_description IS NULL)
  UNION ALL SELECT 'fact_sales', 'invoice_no', 'not_null', (SELECT count(*) FROM fact_sales WHERE invoice_no IS NULL)
  UNION ALL SELECT 'fact_sales', 'stock_code', 'not_null', (SELECT count(*) FROM fact_sales WHERE stock_code IS NULL)
  UNION ALL SELECT 'dim_invoice', 'invoice_no', 'not_null', (SELECT count(*) FROM dim_invoice WHERE invoice_no IS NULL)
  UNION ALL SELECT 'dim_invoice', 'invoice_day', 'not_null', (SELECT count(*) FROM dim_invoice WHERE invoice_day IS NULL)
  UNION ALL SELECT 'kpi_daily', 'sales_date', 'not_null', (SELECT count(*) FROM kpi_daily WHERE sales_date IS NULL)
  UNION ALL SELECT 'kpi_product', 'stock_code', 'not_null', (SELECT count(*) FROM kpi_product WHERE stock_code IS NULL)
  UNION ALL SELECT 'kpi_customer', 'customer_id', 'not_null', (SELECT count(*) FROM kpi_customer WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique',
    (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'stock_code', 'unique',
    (SELECT count(*) FROM (SELECT stock_code FROM dim_products WHERE stock_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_invoice', 'invoice_no', 'unique',
    (SELECT count(*) FROM (SELECT invoice_no FROM dim_invoice WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'kpi_daily', 'sales_date', 'unique',
    (SELECT count(*) FROM (SELECT sales_date FROM kpi_daily WHERE sales_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'kpi_product', 'stock_code', 'unique',
    (SELECT count(*) FROM (SELECT stock_code FROM kpi_product WHERE stock_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'kpi_customer', 'customer_id', 'unique',
    (SELECT count(*) FROM (SELECT customer_id FROM kpi_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sales', 'stock_code', 'relationships',
    (SELECT count(*) FROM fact_sales c WHERE c.stock_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.stock_code = c.stock_code))
  UNION ALL SELECT 'fact_sales', 'customer_id', 'relationships',
    (SELECT count(*) FROM fact_sales c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id))
  UNION ALL SELECT 'dim_invoice', 'customer_id', 'relationships', CAST(NULL AS BIGINT)
  UNION ALL SELECT 'fact_sales_star', 'sales_date', 'relationships',
    (SELECT count(*) FROM fact_sales_star c WHERE c.sales_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_day = c.sales_date))
  UNION ALL SELECT 'fact_sales_star', 'stock_code', 'relationships',
    (SELECT count(*) FROM fact_sales_star c WHERE c.stock_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.stock_code = c.stock_code))
  UNION ALL SELECT 'fact_sales_star', 'customer_id', 'relationships',
    (SELECT count(*) FROM fact_sales_star c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id))
  UNION ALL SELECT 'fact_sales_star', 'invoice_no', 'relationships',
    (SELECT count(*) FROM fact_sales_star c WHERE c.invoice_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_invoice p WHERE p.invoice_no = c.invoice_no))
)
SELECT table_name, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM tests
