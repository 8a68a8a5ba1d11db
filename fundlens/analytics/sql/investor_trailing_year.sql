SELECT id, investor, date,
       count(*) OVER year_before AS prior_deals,
       coalesce(sum(exact) OVER year_before, 0)::VARCHAR::DOUBLE AS prior_deployed,
       coalesce(funding_amount > max(funding_amount) OVER year_before, false) AS is_record
FROM {{exact_deals}}
WHERE investor IS NOT NULL AND date IS NOT NULL
WINDOW year_before AS (
    PARTITION BY investor ORDER BY date - DATE '1970-01-01'
    RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING
)
