, cm AS (
  SELECT customer_id, strftime(sales_date, '%Y-%m') AS year_month, sum(line_amount) AS revenue FROM valid GROUP BY 1, 2
),
f AS (SELECT customer_id, min(year_month) AS first_month FROM cm GROUP BY 1)
SELECT year_month, count(*) AS active_customers,
       count(*) FILTER (WHERE year_month = first_month) AS new_customers,
       count(*) FILTER (WHERE year_month <> first_month) AS returning_customers,
       sum(revenue) FILTER (WHERE year_month = first_month) AS revenue_new,
       sum(revenue) FILTER (WHERE year_month <> first_month) AS revenue_returning
FROM cm JOIN f USING (customer_id) GROUP BY 1
