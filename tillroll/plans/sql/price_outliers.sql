, v AS (SELECT * FROM valid WHERE unit_price > 0),
m AS (SELECT stock_code, quantile_disc(unit_price, 0.5) AS median_price FROM v GROUP BY 1)
SELECT v.invoice_no, v.sales_date, v.customer_id, v.stock_code, v.quantity, v.unit_price, m.median_price,
       CAST(v.unit_price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM v JOIN m USING (stock_code)
WHERE v.unit_price > 2 * m.median_price OR v.unit_price < 0.5 * m.median_price
