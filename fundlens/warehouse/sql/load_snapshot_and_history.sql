WITH loaded AS (SELECT count(*) AS n FROM {{clean_deals}})
SELECT id, run_at AT TIME ZONE 'UTC' AS run_at, rows_loaded, NULL::BIGINT AS snapshot_rows
FROM load_runs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM load_runs) + day, make_timestamp(2025, 2, day, 0, 0, 0),
       (FROM loaded), (FROM loaded)
FROM range(1, 3) AS days(day)
