, hdr AS (SELECT DISTINCT ON (source_file, sheet_name) source_file, sheet_name, headers FROM sheet_headers),
cells AS (
  SELECT r.source_file, r.sheet_name, r.row_no,
         r.cells[list_position(h.headers, 'Invoice')] AS inv,
         r.cells[list_position(h.headers, 'StockCode')] AS sc,
         r.cells[list_position(h.headers, 'Description')] AS descr,
         r.cells[list_position(h.headers, 'Quantity')] AS qty,
         r.cells[list_position(h.headers, 'InvoiceDate')] AS dt,
         r.cells[list_position(h.headers, 'Price')] AS price,
         r.cells[list_position(h.headers, 'Customer ID')] AS cust,
         r.cells[list_position(h.headers, 'Country')] AS ctry,
         r.cells[list_position(h.headers, 'Note')] AS note
  FROM sheet_rows r JOIN hdr h ON r.source_file = h.source_file AND r.sheet_name = h.sheet_name
),
clean AS (
  SELECT source_file, sheet_name, row_no,
    CASE WHEN inv IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE inv END AS inv,
    CASE WHEN sc IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE sc END AS sc,
    CASE WHEN descr IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE descr END AS descr,
    CASE WHEN qty IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE qty END AS qty,
    CASE WHEN dt IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE dt END AS dt,
    CASE WHEN price IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE price END AS price,
    CASE WHEN cust IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE cust END AS cust,
    CASE WHEN ctry IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE ctry END AS ctry,
    CASE WHEN note IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE note END AS note
  FROM cells
),
present AS (
  SELECT source_file, list(DISTINCT hd) AS hs FROM (SELECT source_file, unnest(headers) AS hd FROM hdr) GROUP BY 1
),
bad_files AS (
  SELECT source_file FROM present
  WHERE NOT list_has_all(hs, ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'])
  UNION
  SELECT source_file FROM clean
  WHERE TRY_CAST(qty AS DECIMAL(38,16)) IS NOT NULL
    AND TRY_CAST(qty AS DECIMAL(38,16)) <> floor(TRY_CAST(qty AS DECIMAL(38,16)))
)
SELECT source_file, sheet_name, row_no,
       inv AS invoice_no, sc AS stock_code, descr AS product_description,
       TRY_CAST(TRY_CAST(qty AS DECIMAL(38,16)) AS BIGINT) AS quantity,
       CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(dt AS TIMESTAMP)
            ELSE TIMESTAMP '1899-12-30 00:00:00'
                 + to_seconds(CAST(round(TRY_CAST(dt AS DECIMAL(38,16)) * 86400, 0) AS BIGINT)) END AS invoice_date,
       TRY_CAST(round(TRY_CAST(price AS DECIMAL(38,16)), 4) AS DECIMAL(18,4)) AS unit_price,
       TRY_CAST(TRY_CAST(cust AS DECIMAL(38,16)) AS BIGINT) AS customer_id,
       ctry AS country, note AS "Note"
FROM clean
WHERE source_file NOT IN (SELECT source_file FROM bad_files)
