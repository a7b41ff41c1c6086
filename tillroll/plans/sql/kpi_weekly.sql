SELECT CAST(isoyear(sales_date) AS INTEGER) AS iso_year, CAST(week(sales_date) AS INTEGER) AS iso_week,
       count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(line_amount) AS revenue, sum(line_amount) / count(DISTINCT invoice_no) AS aov
FROM valid
GROUP BY 1, 2
