SELECT invoice_country AS country, year_month, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       sum(line_amount) AS revenue, round(sum(line_amount) / count(DISTINCT invoice_no), 8) AS aov
FROM star_country
WHERE quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)
GROUP BY 1, 2
