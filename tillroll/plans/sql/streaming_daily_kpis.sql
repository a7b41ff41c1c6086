SELECT invoice_day AS sales_date, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(line_amount) AS revenue
FROM stream_valid GROUP BY 1
