WITH records AS (
    SELECT file_id, nullif(regexp_replace(header_line, '^\x{FEFF}', ''), '') AS record
    FROM deal_files
)
SELECT file_id, coalesce(fields, []) AS names FROM {{split_records}}
