SELECT * FROM {{drop_duplicates}} WHERE funding_amount > 0
