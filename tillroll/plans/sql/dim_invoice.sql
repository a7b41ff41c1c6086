SELECT * FROM dim_invoice
