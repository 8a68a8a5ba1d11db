WITH contents AS (
    SELECT file_id, header_line, count(*) AS lines,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM deal_files JOIN deal_lines USING (file_id)
    GROUP BY file_id, header_line
)
SELECT file_id, min(file_id) OVER (PARTITION BY header_line, content) AS first_file_id, lines
FROM contents
QUALIFY file_id <> first_file_id
