WITH delays AS (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM deal_feed)
SELECT provider,
       CASE WHEN delay IS NULL THEN 'untimed' WHEN delay < 0 THEN 'early'
            WHEN delay > 3600 THEN 'late' ELSE 'on_time' END AS timing,
       count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY provider, timing
