SELECT a.id AS id_a, b.id AS id_b, company_name, abs(a.date - b.date)::INTEGER AS days_apart,
       a.funding_amount AS amount_a, b.funding_amount AS amount_b
FROM companies AS a JOIN companies AS b USING (company_name, investor, round)
WHERE id_a < id_b AND days_apart <= 7
  AND 100 * abs(amount_a - amount_b) <= greatest(amount_a, amount_b)
