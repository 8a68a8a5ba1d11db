WITH held AS (
    SELECT investor, company_name, count(*) OVER (PARTITION BY investor) AS size
    FROM companies
    WHERE investor IS NOT NULL AND company_name IS NOT NULL
    GROUP BY investor, company_name
    QUALIFY size >= 5
)
SELECT a.investor AS investor_a, b.investor AS investor_b, count(*) AS shared_companies,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM held AS a JOIN held AS b USING (company_name)
WHERE a.investor < b.investor
GROUP BY a.investor, b.investor, a.size, b.size
HAVING similarity >= 0.5
