WITH stacked AS (
    SELECT 'sector_funding' AS insight, sector AS label, deals, total_funding AS total,
           avg_funding AS average, row_number() OVER (ORDER BY total_funding DESC, sector) AS place
    FROM {{sector_funding}}
    UNION ALL BY NAME
    SELECT 'top_companies' AS insight, company_name AS label, sector, total_raised AS total,
           row_number() OVER (ORDER BY total_raised DESC, company_name, sector) AS place
    FROM {{top_companies}}
    UNION ALL BY NAME
    SELECT 'yearly_trend' AS insight, year::VARCHAR AS label, deals, total_usd_m AS total,
           row_number() OVER (ORDER BY year) AS place
    FROM {{yearly_trend}}
    UNION ALL BY NAME
    SELECT 'round_distribution' AS insight, round AS label, deals, avg_funding AS average,
           row_number() OVER (ORDER BY avg_funding DESC, round) AS place
    FROM {{round_distribution}}
    UNION ALL BY NAME
    SELECT 'top_investors' AS insight, investor AS label, deals, total_deployed AS total,
           row_number() OVER (ORDER BY deals DESC, investor) AS place
    FROM {{top_investors}}
    UNION ALL BY NAME
    SELECT 'city_hotspots' AS insight, city AS label, deals,
           row_number() OVER (ORDER BY deals DESC, city) AS place
    FROM {{city_hotspots}}
)
SELECT insight, place::INTEGER AS position, label, sector, deals, total, average FROM stacked
