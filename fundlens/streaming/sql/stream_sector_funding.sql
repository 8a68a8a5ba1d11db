WITH deals AS (FROM {{upsert_feed_changes}}) FROM {{funding_per_sector}}
