WITH checked AS (
    SELECT file_id,
           list_filter(['company_name', 'sector', 'funding_amount', 'date', 'round'],
                       lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(list_distinct(names), lambda name: name NOT IN (
               'company_name', 'sector', 'city', 'funding_amount', 'round', 'investor', 'date',
               'country')) AS extra
    FROM {{header_names}}
)
SELECT file_id, len(missing) = 0 AS schema_ok,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(extra)::INTEGER AS extra_columns
FROM checked
