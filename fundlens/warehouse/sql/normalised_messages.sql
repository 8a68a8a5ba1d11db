-- Each feed message once, with normalised deal fields and its time of sending in UTC.
WITH raw AS (SELECT DISTINCT * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at) FROM deal_feed)
FROM {{raw_normalised}}
