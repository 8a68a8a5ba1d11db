WITH spellings AS (
    SELECT 'investor' AS column_name, investor AS spelling, count(*) AS deals,
           regexp_replace(lower(investor), '[^\pL\pN]', '', 'g') AS core
    FROM companies GROUP BY investor
    UNION ALL
    SELECT 'round', round, count(*),
           regexp_replace(regexp_replace(lower(round), '[^\pL\pN]', '', 'g'), '(.)round$', '\1')
    FROM companies GROUP BY round
)
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, core ORDER BY deals DESC, spelling)
           AS usual_spelling,
       deals
FROM spellings
WHERE core <> ''
QUALIFY spelling <> usual_spelling
