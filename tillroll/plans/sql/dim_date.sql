SELECT * FROM dim_date ORDER BY date_day
