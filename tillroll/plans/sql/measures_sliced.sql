SELECT sum(line_amount) AS revenue, count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT stock_code) AS products,
       CAST(sum(line_amount) AS DOUBLE) / nullif(count(DISTINCT invoice_no), 0) AS aov,
       CAST(sum(line_amount) AS DOUBLE) / nullif(sum(quantity), 0) AS asp,
       CAST(sum(line_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer,
       CAST(sum(quantity) AS DOUBLE) / nullif(count(DISTINCT invoice_no), 0) AS units_per_order,
       CAST(nullif(count(DISTINCT CASE WHEN is_cancelled THEN invoice_no END), 0) AS DOUBLE)
         / nullif(count(DISTINCT invoice_no), 0) AS cancellation_rate
FROM star s
WHERE s.stock_code IN (SELECT stock_code FROM dim_products WHERE is_product)
  AND year(s.sales_date) = 2022
