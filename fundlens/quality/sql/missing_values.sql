WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM {{normalised_deals}})
FROM nulls UNPIVOT (missing_values FOR column_name IN (*))
