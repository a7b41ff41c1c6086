"""SQL of the two warehouse views, for catalogs that keep views as text.

The text states what ``models.stage_lines`` and ``models.build_sales_star`` compute, over
the stored tables as they are when the view is read.
"""

#: Each file's latest load, repeated writes removed, from a table of all landed rows.
CURRENT_LINES = """(
  SELECT DISTINCT l.* FROM {raw} l
  LEFT SEMI JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM {raw} GROUP BY source_file) latest
    ON l.source_file = latest.source_file AND l.loaded_at = latest.loaded_at
)"""

STG_SALES = """
SELECT trim(invoice_no) AS invoice_no,
       upper(trim(stock_code)) AS stock_code,
       customer_id,
       nullif(trim(product_description), '') AS product_description,
       nullif(trim(country), '') AS country,
       CAST(quantity AS INT) AS quantity,
       unit_price,
       CAST(invoice_date AS TIMESTAMP_NTZ) AS invoice_ts,
       to_date(invoice_date) AS invoice_day,
       CAST(CAST(quantity AS INT) AS DECIMAL(18, 4)) * unit_price AS line_amount
FROM {lines}
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
"""

SALES_STAR = """
SELECT f.invoice_no, f.sales_date, f.customer_id, f.stock_code, f.quantity, f.unit_price, f.line_amount,
       p.product_description, i.country,
       d.date_day, d.year, d.month, d.year_month, d.iso_week, d.dow
FROM {fact_sales_star} f
LEFT JOIN {dim_products} p ON f.stock_code = p.stock_code
LEFT JOIN {dim_invoice} i ON f.invoice_no = i.invoice_no
LEFT JOIN {dim_date} d ON f.sales_date = d.date_day
"""
