WITH habits AS (SELECT provider, date_format FROM {{infer_date_format}}),
raw AS (SELECT DISTINCT message_id, provider, date FROM deal_feed),
readings AS (
    SELECT *, coalesce(iso, iso_time, month_first, day_first, named_month) AS first_reading
    FROM {{raw_date_readings}}
)
SELECT message_id, readings.provider, date, date_format,
       coalesce(CASE WHEN date_format = 'day_first' THEN day_first END, first_reading)
           AS parsed_date,
       parsed_date IS DISTINCT FROM first_reading AS is_reinterpreted
FROM readings JOIN habits ON readings.provider IS NOT DISTINCT FROM habits.provider
