SELECT strftime(sales_date, '%Y-%m') AS year_month, count(*) AS lines, sum(line_amount) AS amount
FROM star GROUP BY 1
