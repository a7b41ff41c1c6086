SELECT invoice_country AS country,
       count(DISTINCT invoice_no) AS orders,
       count(DISTINCT CASE WHEN is_cancelled THEN invoice_no END) AS cancelled_orders,
       CAST(nullif(count(DISTINCT CASE WHEN is_cancelled THEN invoice_no END), 0) AS DOUBLE)
         / count(DISTINCT invoice_no) AS cancellation_rate
FROM star_country GROUP BY 1
