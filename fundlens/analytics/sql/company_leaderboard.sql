SELECT row_number() OVER (ORDER BY total_raised DESC, company_name, sector)::INTEGER AS rank, *
FROM {{top_companies}}
QUALIFY rank <= 10
ORDER BY rank
