SELECT * FROM raw_current
