-- Warehouse models stated in DuckDB SQL over the landed tables (views named
-- retail_lines, sheet_headers, sheet_rows, export_text, country_names).
-- Every query file in this folder is a final SELECT over these definitions;
-- together they state independently what each Spark query must return.
raw_latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM retail_lines GROUP BY source_file
),
raw_current AS (
  SELECT DISTINCT ON (r.source_file, r.sheet_name, r.row_no)
         r.source_file, r.sheet_name, r.row_no, r.loaded_at, r.invoice_no, r.stock_code,
         r.product_description, r.quantity, r.invoice_date, r.unit_price, r.customer_id, r.country
  FROM retail_lines r JOIN raw_latest l ON r.source_file = l.source_file AND r.loaded_at = l.loaded_at
),
stg AS (
  SELECT trim(invoice_no, ' ') AS invoice_no,
         upper(trim(stock_code, ' ')) AS stock_code,
         customer_id,
         nullif(trim(product_description, ' '), '') AS product_description,
         nullif(trim(country, ' '), '') AS country,
         CAST(quantity AS INTEGER) AS quantity,
         unit_price,
         invoice_date AS invoice_ts,
         CAST(invoice_date AS DATE) AS invoice_day,
         CAST(quantity AS DECIMAL(18,4)) * unit_price AS line_amount
  FROM raw_current
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
star AS (
  SELECT invoice_no, invoice_day AS sales_date, customer_id, stock_code, country, quantity,
         unit_price, line_amount, (left(invoice_no, 1) = 'C' OR quantity < 0) AS is_cancelled
  FROM stg WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
),
valid AS (
  SELECT * FROM star WHERE quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)
),
dim_customers AS (
  SELECT customer_id, max(country) AS country FROM stg WHERE customer_id IS NOT NULL GROUP BY customer_id
),
product_pick AS (
  SELECT code AS stock_code, d AS picked FROM (
    SELECT nullif(trim(stock_code, ' '), '') AS code,
           nullif(trim(product_description, ' '), '') AS d,
           row_number() OVER (
             PARTITION BY nullif(trim(stock_code, ' '), '')
             ORDER BY (nullif(trim(product_description, ' '), '') IS NULL),
                      invoice_ts DESC NULLS LAST,
                      nullif(trim(product_description, ' '), '') ASC) AS rn
    FROM stg) t
  WHERE code IS NOT NULL AND rn = 1
),
product_norm AS (
  SELECT stock_code, picked,
         nullif(trim(regexp_replace(lower(coalesce(picked, '')), '[^a-z0-9]+', ' ', 'g'), ' '), '') AS norm
  FROM product_pick
),
dim_products AS (
  SELECT stock_code,
         CASE WHEN norm IS NULL THEN 'Unknown'
              WHEN norm IN ('manual', 'check') OR norm LIKE '%missing%' OR norm LIKE '%damag%' THEN 'Non-product'
              ELSE picked END AS product_description,
         (norm IS NOT NULL AND NOT (norm IN ('manual', 'check') OR norm LIKE '%missing%' OR norm LIKE '%damag%')) AS is_product
  FROM product_norm
),
dim_invoice AS (
  SELECT invoice_no, min(invoice_ts) AS invoice_ts, min(invoice_day) AS invoice_day,
         max(country) AS country, left(invoice_no, 1) = 'C' AS is_cancelled
  FROM stg GROUP BY invoice_no
),
date_bounds AS (
  SELECT min(sales_date) AS lo, max(sales_date) AS hi FROM star
),
dim_date AS (
  SELECT CAST(t.d AS DATE) AS date_day,
         CAST(year(t.d) AS INTEGER) AS year,
         CAST(month(t.d) AS INTEGER) AS month,
         strftime(t.d, '%Y-%m') AS year_month,
         CAST(weekofyear(t.d) AS INTEGER) AS iso_week,
         CAST(isodow(t.d) AS INTEGER) AS dow
  FROM date_bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
  WHERE b.lo IS NOT NULL
),
kpi_daily AS (
  SELECT sales_date, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         sum(line_amount) AS revenue, round(sum(line_amount) / count(DISTINCT invoice_no), 8) AS aov
  FROM valid GROUP BY sales_date
),
kpi_product AS (
  SELECT k.stock_code, p.product_description, k.orders, k.units, k.revenue, k.aov
  FROM (SELECT stock_code, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
               sum(line_amount) AS revenue, round(sum(line_amount) / count(DISTINCT invoice_no), 8) AS aov
        FROM valid GROUP BY stock_code) k
  LEFT JOIN dim_products p ON k.stock_code = p.stock_code
),
kpi_customer AS (
  SELECT customer_id, min(sales_date) AS first_purchase_date, max(sales_date) AS last_purchase_date,
         count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         sum(line_amount) AS revenue, round(sum(line_amount) / count(DISTINCT invoice_no), 8) AS aov
  FROM valid GROUP BY customer_id
),
star_country AS (
  SELECT s.*, i.country AS invoice_country, strftime(s.sales_date, '%Y-%m') AS year_month
  FROM star s LEFT JOIN dim_invoice i ON s.invoice_no = i.invoice_no
),
stream_marks AS (
  SELECT loaded_at,
         max(bmax) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS watermark
  FROM (SELECT loaded_at, max(invoice_date) AS bmax FROM retail_lines GROUP BY loaded_at) b
),
stream_first AS (
  SELECT DISTINCT ON (source_file, sheet_name, row_no) *
  FROM retail_lines ORDER BY source_file, sheet_name, row_no, loaded_at
),
stream_classified AS (
  SELECT f.*, m.watermark, coalesce(f.invoice_date < m.watermark, false) AS is_late
  FROM stream_first f JOIN stream_marks m ON f.loaded_at = m.loaded_at
),
stream_stg AS (
  SELECT trim(invoice_no, ' ') AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code, customer_id,
         nullif(trim(country, ' '), '') AS country, CAST(quantity AS INTEGER) AS quantity,
         invoice_date AS invoice_ts, CAST(invoice_date AS DATE) AS invoice_day, loaded_at,
         CAST(quantity AS DECIMAL(18,4)) * unit_price AS line_amount
  FROM stream_classified
  WHERE NOT is_late AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
stream_valid AS (
  SELECT * FROM stream_stg
  WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND quantity > 0
    AND NOT coalesce(left(invoice_no, 1) = 'C', false)
)
