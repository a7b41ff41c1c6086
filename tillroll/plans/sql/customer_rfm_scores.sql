, base AS (
  SELECT customer_id,
         CAST(date_diff('day', last_purchase_date, (SELECT max(sales_date) FROM star) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
         orders AS frequency, revenue AS monetary
  FROM kpi_customer
),
n AS (SELECT count(*) AS n FROM base),
scored AS (
  SELECT b.*,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM base o WHERE o.recency_days > b.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM base o WHERE o.frequency < b.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM base o
                          WHERE (o.monetary IS NULL AND b.monetary IS NOT NULL) OR o.monetary < b.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
  FROM base b
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored
