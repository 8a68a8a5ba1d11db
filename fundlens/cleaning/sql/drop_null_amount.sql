SELECT * FROM {{normalised_deals}} WHERE funding_amount IS NOT NULL
