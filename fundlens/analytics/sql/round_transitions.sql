WITH timeline AS (FROM {{company_funding_timeline}})
SELECT a.round AS from_round, b.round AS to_round, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.round) AS share,
       median(b.days_since_previous)::DOUBLE AS median_days
FROM timeline AS a
LEFT JOIN timeline AS b ON b.company_name = a.company_name AND b.event_no = a.event_no + 1
GROUP BY a.round, b.round
