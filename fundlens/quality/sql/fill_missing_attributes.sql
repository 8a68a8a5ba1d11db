WITH votes AS (
    SELECT company_name, attribute, value
    FROM companies UNPIVOT (value FOR attribute IN (sector, city, country))
    GROUP BY company_name, attribute, value
    QUALIFY row_number() OVER (PARTITION BY company_name, attribute
                               ORDER BY count(*) DESC, value) = 1
), usual AS (
    FROM votes PIVOT (max(value) FOR attribute IN ('sector', 'city', 'country'))
)
SELECT id, company_name, coalesce(c.sector, u.sector) AS sector, coalesce(c.city, u.city) AS city,
       coalesce(c.country, u.country) AS country,
       (c.sector IS NULL AND u.sector IS NOT NULL)::INTEGER
           + (c.city IS NULL AND u.city IS NOT NULL)::INTEGER
           + (c.country IS NULL AND u.country IS NOT NULL)::INTEGER AS filled
FROM companies AS c LEFT JOIN usual AS u USING (company_name)
