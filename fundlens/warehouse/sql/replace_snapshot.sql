FROM {{clean_deals}}
