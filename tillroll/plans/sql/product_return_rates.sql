, p AS (
  SELECT stock_code,
         CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0 AND NOT coalesce(left(invoice_no, 1) = 'C', false)), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0 AND left(invoice_no, 1) = 'C'), 0) AS BIGINT) AS units_returned
  FROM star GROUP BY 1
)
SELECT stock_code, units_sold, units_returned,
       CAST(units_returned AS DOUBLE) / nullif(units_sold, 0) AS return_rate
FROM p WHERE units_sold > 0 OR units_returned > 0
