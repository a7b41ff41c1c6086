SELECT stock_code, strftime(sales_date, '%Y-%m') AS year_month, count(*) AS lines,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       CAST(sum(line_amount) AS DOUBLE) / nullif(CAST(sum(quantity) AS DOUBLE), 0) AS avg_price
FROM valid WHERE unit_price > 0 GROUP BY 1, 2
