SELECT * FROM stg
