SELECT * FROM {{normalised_deals}} WHERE funding_amount > 0
