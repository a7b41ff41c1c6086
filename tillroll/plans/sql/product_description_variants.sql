, v AS (
  SELECT stock_code, product_description AS raw_description, count(*) AS lines,
         min(invoice_ts) AS first_seen, max(invoice_ts) AS last_seen
  FROM stg WHERE stock_code <> '' GROUP BY 1, 2
),
n AS (
  SELECT *, nullif(trim(regexp_replace(lower(coalesce(raw_description, '')), '[^a-z0-9]+', ' ', 'g'), ' '), '') AS norm FROM v
)
SELECT stock_code, raw_description, norm,
       CASE WHEN norm IS NULL THEN 'Unknown'
            WHEN norm IN ('manual', 'check') OR norm LIKE '%missing%' OR norm LIKE '%damag%' THEN 'Non-product'
            ELSE 'Product' END AS class,
       lines, first_seen, last_seen
FROM n
