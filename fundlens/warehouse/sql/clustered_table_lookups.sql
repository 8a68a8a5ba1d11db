SELECT unnest(list_filter([
           if(year = 2021, 'year', NULL),
           if(sector = 'Cold Chain', 'sector', NULL),
           if(round = 'Series A', 'round', NULL),
           if(year = 2021 AND sector = 'Cold Chain' AND round = 'Series A', 'all_three', NULL),
           if(year IS NULL, 'undated', NULL)
       ], lambda name: name IS NOT NULL)) AS lookup,
       id, company_name, sector, round, year, funding_amount
FROM companies
