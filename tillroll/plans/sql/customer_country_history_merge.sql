, load_lines AS (
  SELECT customer_id, invoice_date AS invoice_ts, nullif(trim(country, ' '), '') AS country
  FROM raw_current
  WHERE loaded_at > TIMESTAMP '2023-07-01' AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
    AND customer_id IS NOT NULL AND invoice_date IS NOT NULL AND nullif(trim(country, ' '), '') IS NOT NULL
),
latest AS (
  SELECT * FROM country_history QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY version DESC) = 1
),
steps AS (
  SELECT l.customer_id, l.invoice_ts, l.country, n.version AS last_version,
         coalesce(lag(l.country) OVER (PARTITION BY l.customer_id ORDER BY l.invoice_ts, l.country), n.country) AS before
  FROM load_lines l LEFT JOIN latest n ON l.customer_id = n.customer_id
  WHERE n.customer_id IS NULL OR l.invoice_ts > n.valid_from
),
opened AS (
  SELECT customer_id, country, invoice_ts AS valid_from,
         coalesce(last_version, 0) + row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, country) AS version
  FROM steps WHERE before IS NULL OR before <> country
),
versions AS (
  SELECT customer_id, version, country, valid_from, valid_to FROM country_history
  UNION ALL
  SELECT customer_id, version, country, valid_from, NULL FROM opened
)
SELECT v.customer_id, v.version, v.country, v.valid_from, coalesce(o.valid_from, v.valid_to) AS valid_to,
       coalesce(o.valid_from, v.valid_to) IS NULL AS is_current
FROM versions v LEFT JOIN opened o ON o.customer_id = v.customer_id AND o.version = v.version + 1
