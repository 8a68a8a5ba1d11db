-- The table `raw` with the day that each format reads in its date text, as a column per format.
WITH texts AS (
    SELECT *,
           regexp_replace(date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$|.*0000.*',
                          '', 'g') AS t
    FROM raw
)
SELECT * EXCLUDE (t),
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?')
            THEN try_strptime(t, '%Y-%m-%d')::DATE END AS iso,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d')
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')::DATE END AS iso_time,
       CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(t, '%m/%d/%Y')::DATE END AS month_first,
       CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(t, '%d/%m/%Y')::DATE END AS day_first,
       CASE WHEN regexp_full_match(t, '\d\d? [A-Za-z]{3} \d{4}')
            THEN try_strptime(t, '%d %b %Y')::DATE END AS named_month
FROM texts
