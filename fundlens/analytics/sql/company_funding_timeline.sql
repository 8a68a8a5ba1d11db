WITH rounds AS (
    SELECT company_name, date, round, count(DISTINCT investor) AS investors, sum(exact) AS total
    FROM {{exact_deals}}
    WHERE company_name IS NOT NULL AND date IS NOT NULL AND round IS NOT NULL
    GROUP BY ALL
)
SELECT company_name, row_number() OVER history::INTEGER AS event_no, date, round, investors,
       total::VARCHAR::DOUBLE AS raised,
       sum(total) OVER history::VARCHAR::DOUBLE AS raised_to_date,
       (date - lag(date) OVER history)::INTEGER AS days_since_previous,
       raised / nullif(lag(total) OVER history, 0)::VARCHAR::DOUBLE AS step_up
FROM rounds
WINDOW history AS (PARTITION BY company_name ORDER BY date, round)
