WITH records AS (SELECT file_id, line_no, line_text AS record FROM deal_lines)
SELECT file_id, line_no, names, fields,
       CASE WHEN record IS NULL OR regexp_full_match(record, '[ \t]*') THEN 'skipped'
            WHEN len(fields) <= len(names) THEN 'accepted'
            ELSE 'rejected' END AS outcome
FROM {{split_records}} LEFT JOIN {{header_names}} USING (file_id)
