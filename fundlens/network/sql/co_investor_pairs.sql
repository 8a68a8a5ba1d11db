WITH members AS (SELECT DISTINCT company_name, round, date, investor FROM companies)
SELECT a.investor AS investor_a, b.investor AS investor_b, count(*) AS shared_rounds,
       count(DISTINCT company_name) AS shared_companies, max(date) AS last_date
FROM members AS a JOIN members AS b USING (company_name, round, date)
WHERE a.investor < b.investor
GROUP BY ALL
