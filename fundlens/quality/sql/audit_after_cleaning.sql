WITH deals AS MATERIALIZED (FROM {{clean_deals}}) FROM {{audit_of_deals}}
