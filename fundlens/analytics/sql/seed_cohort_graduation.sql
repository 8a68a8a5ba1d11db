WITH seeded AS (
    SELECT company_name AS name, min(date) AS seed
    FROM companies
    WHERE round = 'Seed' AND company_name IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), with_a AS (
    SELECT *, (SELECT min(date) FROM companies
               WHERE company_name = name AND round = 'Series A' AND date > seed) AS a
    FROM seeded
), with_b AS (
    SELECT *, (SELECT min(date) FROM companies
               WHERE company_name = name AND round = 'Series B' AND date > a) AS b
    FROM with_a
), with_c AS (
    SELECT *, (SELECT min(date) FROM companies
               WHERE company_name = name AND round = 'Series C' AND date > b) AS c
    FROM with_b
)
SELECT year(seed)::INTEGER AS cohort_year, count(*) AS seeded, count(a) AS reached_a,
       count(b) AS reached_b, count(c) AS reached_c, median(a - seed)::DOUBLE AS median_days_to_a
FROM with_c
GROUP BY ALL
