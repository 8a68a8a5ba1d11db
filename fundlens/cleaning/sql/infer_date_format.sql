WITH raw AS (SELECT DISTINCT message_id, provider, date FROM deal_feed),
ballots AS (
    SELECT provider, count(*) AS messages,
           [count(iso), count(iso_time), count(month_first), count(day_first), count(named_month)]
               AS votes,
           count(coalesce(iso, iso_time, month_first, day_first, named_month)) AS readable
    FROM {{raw_date_readings}}
    GROUP BY provider
)
SELECT provider,
       CASE WHEN readable > 0 THEN ['iso', 'iso_time', 'month_first', 'day_first', 'named_month'][
           list_position(votes, list_max(votes))] END AS date_format,
       messages, list_max(votes) AS parsed, readable - list_max(votes) AS lost
FROM ballots
