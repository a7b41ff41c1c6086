, branch_current AS (
  SELECT DISTINCT ON (source_file, sheet_name, row_no) *
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY source_file) AS latest FROM branch_lines)
  WHERE loaded_at = latest
),
all_lines AS (
  SELECT trim(invoice_no, ' ') AS invoice_no, CAST(invoice_date AS DATE) AS invoice_day, customer_id, source_file
  FROM (SELECT invoice_no, stock_code, invoice_date, customer_id, source_file FROM raw_current
        UNION ALL
        SELECT invoice_no, stock_code, invoice_date, customer_id, source_file FROM branch_current)
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
)
SELECT invoice_no, count(DISTINCT invoice_day) AS days, count(DISTINCT customer_id) AS customers,
       min(invoice_day) AS first_day, max(invoice_day) AS last_day, count(*) AS lines,
       count(DISTINCT source_file) AS files
FROM all_lines
GROUP BY invoice_no
HAVING count(DISTINCT invoice_day) > 1 OR count(DISTINCT customer_id) > 1
