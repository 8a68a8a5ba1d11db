SELECT DISTINCT company_name, sector, city, funding_amount, round, investor, date, country, year
FROM {{normalised_messages}}
WHERE change_type = 'new' AND funding_amount > 0
