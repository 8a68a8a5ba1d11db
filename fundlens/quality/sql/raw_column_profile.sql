WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM raw_deals UNPIVOT (value FOR column_name IN (*))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM raw_deals) AS n_rows,
       (SELECT count(*) FROM raw_deals) - coalesce(sum(n), 0)::BIGINT AS nulls,
       count(value) AS distinct_values,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM (DESCRIBE raw_deals) LEFT JOIN counts USING (column_name)
GROUP BY column_name
