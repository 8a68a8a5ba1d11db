-- The table `records` with the unquoted fields of its text `record`; null if badly quoted.
SELECT *,
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(
               regexp_extract_all(record || ',', '("([^"]|"")*"|[^",]*),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
       END AS fields
FROM records
