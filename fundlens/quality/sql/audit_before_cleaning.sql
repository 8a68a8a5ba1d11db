WITH deals AS MATERIALIZED (FROM {{normalised_deals}}) FROM {{audit_of_deals}}
