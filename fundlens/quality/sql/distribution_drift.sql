WITH sides AS (
    SELECT false AS is_new, sector, city, round, investor, country, year::VARCHAR AS year
    FROM companies
    UNION ALL
    SELECT true, sector, city, round, investor, country, year::VARCHAR FROM {{clean_deals}}
), counts AS (
    SELECT column_name, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now,
           sum(was) OVER (PARTITION BY column_name) AS all_was,
           sum(now) OVER (PARTITION BY column_name) AS all_now
    FROM sides UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (sector, city, round, investor, country, year))
    GROUP BY column_name, value
)
SELECT column_name,
       count(*) FILTER (was > 0 AND now > 0) AS values_kept,
       count(*) FILTER (was = 0) AS values_added,
       count(*) FILTER (now = 0) AS values_gone,
       sum(abs(was * all_now - now * all_was)) / nullif(2 * max(all_was * all_now), 0) AS distance
FROM unnest(['sector', 'city', 'round', 'investor', 'country', 'year']) AS names(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
