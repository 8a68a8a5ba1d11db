SELECT file_id, len(h.names)::INTEGER AS n_columns,
       CASE WHEN len(h.names) > 0 THEN array_to_string(h.names, '|') END AS column_names,
       count(*) FILTER (outcome = 'accepted') AS accepted_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped_lines,
       count(*) FILTER (outcome = 'accepted' AND len(fields) < len(h.names)) AS short_lines
FROM {{header_names}} AS h LEFT JOIN {{line_outcomes}} USING (file_id)
GROUP BY file_id, h.names
