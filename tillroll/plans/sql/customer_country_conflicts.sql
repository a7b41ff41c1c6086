SELECT customer_id, CAST(count(DISTINCT country) AS INTEGER) AS country_count,
       list_sort(list(DISTINCT country)) AS countries, max(country) AS kept_country, count(*) AS lines
FROM stg WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT country) >= 2
