WITH deals AS (SELECT * EXCLUDE (id) FROM companies) FROM {{report_of_deals}}
