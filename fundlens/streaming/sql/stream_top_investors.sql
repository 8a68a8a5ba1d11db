WITH windowed AS (
    SELECT date_trunc('day', sent_at) - INTERVAL 1 DAY * unnest(range(7)) AS window_start,
           investor, exact
    FROM (WITH deals AS (FROM {{normalised_messages}}) FROM {{with_exact_amounts}})
    WHERE change_type = 'new' AND sent_at IS NOT NULL AND investor IS NOT NULL
      AND funding_amount > 0
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, investor)::INTEGER
           AS rank,
       investor, count(*) AS deals, sum(exact)::VARCHAR::DOUBLE AS total_deployed
FROM windowed
GROUP BY window_start, investor
QUALIFY rank <= 10
