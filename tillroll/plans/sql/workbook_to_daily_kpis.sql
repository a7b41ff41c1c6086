, wb AS (
  SELECT * FROM (
    SELECT r.source_file,
           r.cells[list_position(h.headers, 'Invoice')] AS invoice_no,
           r.cells[list_position(h.headers, 'StockCode')] AS stock_code,
           r.cells[list_position(h.headers, 'Quantity')] AS qty,
           r.cells[list_position(h.headers, 'InvoiceDate')] AS dt,
           r.cells[list_position(h.headers, 'Price')] AS price,
           r.cells[list_position(h.headers, 'Customer ID')] AS cust
    FROM sheet_rows r JOIN (SELECT DISTINCT ON (source_file, sheet_name) * FROM sheet_headers) h
      ON r.source_file = h.source_file AND r.sheet_name = h.sheet_name) t
),
tok AS (
  SELECT source_file,
    CASE WHEN invoice_no IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE invoice_no END AS invoice_no,
    CASE WHEN stock_code IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE stock_code END AS stock_code,
    CASE WHEN qty IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE qty END AS qty,
    CASE WHEN dt IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE dt END AS dt,
    CASE WHEN price IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE price END AS price,
    CASE WHEN cust IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE cust END AS cust
  FROM wb
),
present AS (
  SELECT source_file, list(DISTINCT hd) AS hs
  FROM (SELECT source_file, unnest(headers) AS hd FROM (SELECT DISTINCT ON (source_file, sheet_name) * FROM sheet_headers)) GROUP BY 1
),
bad AS (
  SELECT source_file FROM present
  WHERE NOT list_has_all(hs, ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'])
  UNION
  SELECT source_file FROM tok
  WHERE TRY_CAST(qty AS DECIMAL(38,16)) IS NOT NULL AND TRY_CAST(qty AS DECIMAL(38,16)) <> floor(TRY_CAST(qty AS DECIMAL(38,16)))
),
typed AS (
  SELECT trim(invoice_no, ' ') AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code,
         TRY_CAST(TRY_CAST(cust AS DECIMAL(38,16)) AS BIGINT) AS customer_id,
         CAST(TRY_CAST(TRY_CAST(qty AS DECIMAL(38,16)) AS BIGINT) AS INTEGER) AS quantity,
         TRY_CAST(round(TRY_CAST(price AS DECIMAL(38,16)), 4) AS DECIMAL(18,4)) AS unit_price,
         CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(dt AS TIMESTAMP)
              ELSE TIMESTAMP '1899-12-30 00:00:00'
                   + to_seconds(CAST(round(TRY_CAST(dt AS DECIMAL(38,16)) * 86400, 0) AS BIGINT)) END AS invoice_ts
  FROM tok WHERE source_file NOT IN (SELECT source_file FROM bad)
),
wv AS (
  SELECT invoice_no, CAST(invoice_ts AS DATE) AS sales_date, quantity,
         CAST(quantity AS DECIMAL(18,4)) * unit_price AS line_amount
  FROM typed
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
    AND quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)
)
SELECT sales_date, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(line_amount) AS revenue, round(sum(line_amount) / count(DISTINCT invoice_no), 8) AS aov
FROM wv GROUP BY sales_date ORDER BY sales_date
