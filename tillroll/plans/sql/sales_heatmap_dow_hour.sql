SELECT CAST(isodow(invoice_ts) AS INTEGER) AS dow, CAST(hour(invoice_ts) AS INTEGER) AS hour,
       count(DISTINCT invoice_no) AS orders, count(*) AS lines, sum(line_amount) AS revenue
FROM stg
WHERE invoice_ts IS NOT NULL AND quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)
GROUP BY 1, 2
