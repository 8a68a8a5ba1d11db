WITH messages AS (
    SELECT DISTINCT message_id, provider, sent_at AT TIME ZONE 'UTC' AS sent, change_type
    FROM deal_feed
    WHERE provider IS NOT NULL AND sent_at IS NOT NULL
), marked AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY provider ORDER BY sent) + INTERVAL 30 MINUTE
                  AS opens
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY provider ORDER BY sent) AS run FROM marked
)
SELECT provider, min(sent) AS first_sent, max(sent) AS last_sent, count(*) AS messages,
       count(*) FILTER (change_type = 'withdraw') AS withdrawals
FROM numbered
GROUP BY provider, run
