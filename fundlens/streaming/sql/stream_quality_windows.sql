SELECT provider, date_trunc('hour', sent_at) AS hour_start, count(*) AS total_records,
       9 * count(*) - count(company_name) - count(sector) - count(city) - count(funding_amount)
           - count(round) - count(investor) - count(date) - count(country) - count(year)
           AS missing_values,
       count(*) - count(DISTINCT row(company_name, sector, city, funding_amount, round, investor,
                                     date, country)) AS duplicates,
       count(*) FILTER (funding_amount <= 0) AS invalid_funding,
       count(*) - count(date) AS date_nulls,
       missing_values + duplicates + invalid_funding + date_nulls AS issues,
       greatest(100 - issues, 0) AS quality_score, if(issues = 0, 'PASS', 'WARN') AS status
FROM {{normalised_messages}}
WHERE sent_at IS NOT NULL AND change_type IN ('new', 'amend')
GROUP BY provider, hour_start
