SELECT * EXCLUDE (amount_text),
       CASE WHEN bool_or(contains(amount_text, '₹')) THEN 'rupee'
            WHEN bool_or(contains(amount_text, '$')) THEN 'dollar'
            ELSE 'unmarked' END AS currency
FROM {{normalised_with_amount_text}}
WHERE funding_amount > 0
GROUP BY ALL
