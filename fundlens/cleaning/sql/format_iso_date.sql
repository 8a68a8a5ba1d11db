SELECT * REPLACE (date::VARCHAR AS date) FROM {{parse_date}}
