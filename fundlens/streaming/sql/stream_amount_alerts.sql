WITH typical AS (
    SELECT round,
           (quantile_disc(funding_amount, 0.5) - quantile_disc(-funding_amount, 0.5)) / 2
               AS typical_amount
    FROM companies
    GROUP BY round
)
SELECT message_id, deal_id, company_name, round, funding_amount, typical_amount,
       if(funding_amount > typical_amount, 'high', 'low') AS side
FROM {{normalised_messages}} JOIN typical USING (round)
WHERE change_type IN ('new', 'amend') AND funding_amount > 0
  AND funding_amount NOT BETWEEN typical_amount / 10 AND typical_amount * 10
