, file_loads AS (
  SELECT source_file, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at, count(*) AS written
  FROM retail_lines GROUP BY source_file
),
distinct_rows AS (
  SELECT source_file, count(*) AS kept
  FROM (SELECT DISTINCT source_file, loaded_at, sheet_name, row_no FROM retail_lines) t GROUP BY source_file
),
latest_rows AS (
  SELECT DISTINCT r.source_file, r.sheet_name, r.row_no, r.loaded_at, r.invoice_date
  FROM retail_lines r JOIN raw_latest l ON r.source_file = l.source_file AND r.loaded_at = l.loaded_at
),
latest AS (
  SELECT source_file, count(*) AS rows_latest,
         count(*) FILTER (WHERE invoice_date < loaded_at - INTERVAL 14 DAY) AS late_rows,
         count(*) FILTER (WHERE invoice_date IS NULL) AS undated_rows,
         min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date
  FROM latest_rows GROUP BY source_file
)
SELECT f.source_file, f.loads, f.first_loaded_at, f.last_loaded_at, l.rows_latest,
       f.written - d.kept AS repeated_writes, l.late_rows, l.undated_rows, l.min_invoice_date, l.max_invoice_date
FROM file_loads f JOIN distinct_rows d ON f.source_file = d.source_file JOIN latest l ON f.source_file = l.source_file
