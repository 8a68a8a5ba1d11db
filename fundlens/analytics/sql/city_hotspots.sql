SELECT city, count(city) AS deals
FROM companies
GROUP BY ALL
HAVING deals > 0
ORDER BY deals DESC, city
LIMIT 10
