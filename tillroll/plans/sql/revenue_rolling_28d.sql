, daily AS (SELECT sales_date, sum(line_amount) AS revenue FROM star GROUP BY 1),
inv AS (SELECT DISTINCT invoice_no, sales_date FROM star)
SELECT d.date_day,
       (SELECT revenue FROM daily x WHERE x.sales_date = d.date_day) AS revenue,
       (SELECT sum(revenue) FROM daily x WHERE x.sales_date BETWEEN d.date_day - INTERVAL 27 DAY AND d.date_day) AS revenue_28d,
       (SELECT count(DISTINCT invoice_no) FROM inv x WHERE x.sales_date BETWEEN d.date_day - INTERVAL 27 DAY AND d.date_day) AS orders_28d
FROM dim_date d
