, l AS (
  SELECT customer_id, invoice_ts, country FROM stg
  WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND country IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN lag(country) OVER w IS NULL OR lag(country) OVER w <> country THEN 1 ELSE 0 END AS starts
  FROM l WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_ts, country)
),
v AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY invoice_ts, country) AS version FROM f
),
g AS (
  SELECT customer_id, CAST(version AS INTEGER) AS version, any_value(country) AS country,
         min(invoice_ts) AS valid_from, count(*) AS lines
  FROM v GROUP BY 1, 2
),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to FROM g)
SELECT customer_id, version, country, valid_from, valid_to, valid_to IS NULL AS is_current, lines FROM h
