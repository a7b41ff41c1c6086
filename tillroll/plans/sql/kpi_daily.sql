SELECT * FROM kpi_daily ORDER BY sales_date
