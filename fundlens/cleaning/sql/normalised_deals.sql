WITH raw AS (FROM raw_deals) FROM {{raw_normalised}}
