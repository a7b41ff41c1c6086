SELECT 'stg_sales' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'fact_sales', 'marts', 'table', (SELECT count(*) FROM stg)
UNION ALL SELECT 'fact_sales_star', 'marts', 'table', (SELECT count(*) FROM star)
UNION ALL SELECT 'dim_customers', 'marts', 'table', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_products', 'marts', 'table', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'dim_invoice', 'marts', 'table', (SELECT count(*) FROM dim_invoice)
UNION ALL SELECT 'dim_date', 'marts', 'table', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'kpi_daily', 'reporting', 'table', (SELECT count(*) FROM kpi_daily)
UNION ALL SELECT 'kpi_product', 'reporting', 'table', (SELECT count(*) FROM kpi_product)
UNION ALL SELECT 'kpi_customer', 'reporting', 'table', (SELECT count(*) FROM kpi_customer)
UNION ALL SELECT 'sales_star', 'reporting', 'view', (SELECT count(*) FROM star)
