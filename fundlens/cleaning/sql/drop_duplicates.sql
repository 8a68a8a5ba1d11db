SELECT DISTINCT * FROM {{normalised_deals}}
