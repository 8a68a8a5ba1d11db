WITH deals AS (FROM companies) FROM {{with_exact_amounts}}
