WITH loaded AS MATERIALIZED (
    SELECT id::BIGINT AS id, company_name, sector, city, funding_amount, round, investor, date,
           country
    FROM (WITH raw AS (SELECT * EXCLUDE (year) FROM {{csv_export}}) FROM {{raw_normalised}})
    WHERE company_name IS NOT NULL AND funding_amount > 0
), winners AS MATERIALIZED (
    FROM {{usable_messages}}
    WHERE change_type = 'withdraw' OR company_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY sent_at DESC, message_id DESC) = 1
), fed AS MATERIALIZED (
    FROM loaded WHERE id NOT IN (SELECT deal_id FROM winners)
    UNION ALL
    SELECT deal_id, company_name, sector, city, funding_amount, round, investor, date, country
    FROM winners WHERE change_type <> 'withdraw'
), unseen AS (
    SELECT * EXCLUDE (year) FROM {{clean_deals}} WHERE company_name IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (id) FROM fed
), taken AS (
    SELECT id FROM loaded UNION ALL SELECT deal_id FROM deal_feed
), merged AS MATERIALIZED (
    FROM fed
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM taken) + row_number() OVER (), * FROM unseen
)
SELECT 'load' AS stage, *, (SELECT count(*) FROM loaded) AS table_rows,
       (SELECT max(id) FROM loaded) AS last_id
FROM (WITH deals AS (FROM loaded) FROM {{funding_per_sector}})
UNION ALL
SELECT 'feed', *, (SELECT count(*) FROM fed), (SELECT max(id) FROM fed)
FROM (WITH deals AS (FROM fed) FROM {{funding_per_sector}})
UNION ALL
SELECT 'merge', *, (SELECT count(*) FROM merged), (SELECT max(id) FROM merged)
FROM (WITH deals AS (FROM merged) FROM {{funding_per_sector}})
