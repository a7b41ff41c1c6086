SELECT s.invoice_no, s.sales_date, s.customer_id, s.stock_code, s.quantity, s.unit_price, s.line_amount,
       p.product_description, i.country, d.date_day, d.year, d.month, d.year_month, d.iso_week, d.dow
FROM star s
LEFT JOIN dim_products p ON s.stock_code = p.stock_code
LEFT JOIN dim_invoice i ON s.invoice_no = i.invoice_no
LEFT JOIN dim_date d ON s.sales_date = d.date_day
