SELECT (SELECT count(*) FROM raw_current) AS raw_rows, (SELECT sum(line_amount) FROM star) AS star_amount
