-- Brute force: every name against every other.
WITH names AS (
    SELECT DISTINCT company_name AS name,
           regexp_replace(lower(company_name), '[^\pL\pN]', '', 'g') AS core, length(core) AS size
    FROM companies
    WHERE size >= 6
)
SELECT a.name AS name_a, b.name AS name_b, (a.core <> b.core)::INTEGER AS edits
FROM names AS a JOIN names AS b ON a.name < b.name AND abs(a.size - b.size) <= 1
-- DuckDB's levenshtein counts bytes, so the edit is looked for position by position.
WHERE CASE WHEN left(a.core, 3) = left(b.core, 3) OR right(a.core, 3) = right(b.core, 3) THEN
    list_bool_or(list_transform(range(greatest(a.size, b.size)), lambda before:
        left(a.core, before) = left(b.core, before)
        AND right(a.core, greatest(a.size, b.size) - before - 1)
          = right(b.core, greatest(a.size, b.size) - before - 1)))
END
