SELECT (SELECT count(*) FROM raw_deals) AS rows_in,
       (SELECT count(*) FROM raw_deals) - count(*) AS duplicates_removed,
       count(*) FILTER (funding_amount IS NULL) AS null_amounts,
       count(*) FILTER (funding_amount <= 0) AS invalid_amounts,
       count(*) FILTER (funding_amount > 0) AS rows_out
FROM {{drop_duplicates}}
