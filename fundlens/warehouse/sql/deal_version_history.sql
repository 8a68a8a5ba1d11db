WITH entries AS (
    SELECT * FROM {{usable_messages}}
    UNION ALL BY NAME
    SELECT id AS deal_id, 'stored' AS change_type, * EXCLUDE (id) FROM companies
), ended AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY deal_id ORDER BY sent_at NULLS FIRST, message_id)
                  AS valid_to
    FROM entries
)
SELECT deal_id,
       row_number() OVER (PARTITION BY deal_id ORDER BY sent_at NULLS FIRST, message_id)::INTEGER
           AS version,
       message_id, sent_at AS valid_from, valid_to,
       company_name, sector, city, funding_amount, round, investor, date, country, year
FROM ended
WHERE change_type <> 'withdraw'
