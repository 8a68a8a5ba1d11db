WITH raw AS (SELECT *, funding_amount AS amount_text FROM raw_deals) FROM {{raw_normalised}}
