SELECT * FROM kpi_customer
