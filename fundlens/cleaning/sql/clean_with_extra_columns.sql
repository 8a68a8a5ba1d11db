WITH raw AS (
    SELECT deal_id,
           CASE WHEN COLUMNS('change_type|provider') NOT IN {{missing_words}}
                THEN nullif(regexp_replace(COLUMNS('change_type|provider'),
                     '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') END,
           company_name, sector, city, funding_amount, round, investor, date, country
    FROM deal_feed
)
SELECT DISTINCT * FROM {{raw_normalised}} WHERE funding_amount > 0
