-- The counts, amount statistics and score of the table `deals`.
WITH counted AS (
    SELECT count(*) AS total_records,
           9 * count(*) - count(company_name) - count(sector) - count(city) - count(funding_amount)
               - count(round) - count(investor) - count(date) - count(country) - count(year)
               AS missing_values,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deals)) AS duplicates,
           count(*) FILTER (funding_amount <= 0) AS invalid_funding,
           count(*) FILTER (funding_amount < 0) AS negative_funding,
           count(*) FILTER (funding_amount = 0) AS zero_funding,
           count(*) - count(date) AS date_nulls,
           round(min(exact), 2)::VARCHAR::DOUBLE AS min_amount,
           round(max(exact), 2)::VARCHAR::DOUBLE AS max_amount,
           sign(sum(exact))
               * (floor(200 * abs(sum(exact)) + count(exact))::HUGEINT // (2 * count(exact))) / 100
               AS mean_amount,
           round(median(exact), 2)::VARCHAR::DOUBLE AS median_amount
    FROM {{with_exact_amounts}}
)
SELECT *, duplicates + invalid_funding + date_nulls + missing_values AS issues,
       greatest(100 - issues, 0) AS quality_score, if(issues = 0, 'PASS', 'WARN') AS status
FROM counted
