WITH extracted AS (FROM {{extract_csv_files}}),
raw AS (SELECT * EXCLUDE (line_no) FROM extracted)
SELECT DISTINCT * FROM {{raw_normalised}} WHERE funding_amount > 0
