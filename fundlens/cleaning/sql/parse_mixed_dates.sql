WITH raw AS (SELECT date, count(*) AS n_rows FROM raw_deals WHERE date IS NOT NULL GROUP BY ALL)
SELECT date AS date_text, n_rows,
       CASE WHEN iso IS NOT NULL THEN 'iso'
            WHEN iso_time IS NOT NULL THEN 'iso_time'
            WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN named_month IS NOT NULL THEN 'named_month' END AS date_format,
       coalesce(iso, iso_time, month_first, day_first, named_month) AS parsed_date,
       year(parsed_date)::INTEGER AS year,
       parsed_date::VARCHAR AS iso_date
FROM {{raw_date_readings}}
