WITH raw AS (
    SELECT file_id, line_no,
           nullif(fields[list_position(names, 'company_name')], '') AS company_name,
           nullif(fields[list_position(names, 'sector')], '') AS sector,
           nullif(fields[list_position(names, 'city')], '') AS city,
           nullif(fields[list_position(names, 'funding_amount')], '') AS funding_amount,
           nullif(fields[list_position(names, 'round')], '') AS round,
           nullif(fields[list_position(names, 'investor')], '') AS investor,
           nullif(fields[list_position(names, 'date')], '') AS date,
           nullif(fields[list_position(names, 'country')], '') AS country
    FROM {{line_outcomes}}
    WHERE outcome = 'accepted'
)
FROM {{raw_without_missing_words}}
