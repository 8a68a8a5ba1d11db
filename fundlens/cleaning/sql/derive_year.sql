SELECT *, year(date)::INTEGER AS year FROM {{parse_date}}
