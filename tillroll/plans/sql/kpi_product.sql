SELECT * FROM kpi_product
