-- The table `raw` with the text of funding_amount replaced by its finite number, or null.
WITH bare AS (
    SELECT *, regexp_replace(funding_amount, '[$₹,\pZ\t-\r\x1c-\x1f\x85]', '', 'g') AS digits
    FROM raw
), numbers AS (
    SELECT * EXCLUDE (digits),
           CASE WHEN NOT regexp_matches(digits, '(^|[^0-9])_|_($|[^0-9])')
                 AND regexp_full_match(replace(digits, '_', ''),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(digits, '_', '') AS DOUBLE) END AS number
    FROM bare
)
SELECT * EXCLUDE (number)
         REPLACE (CASE WHEN number = 0 THEN 0 WHEN isfinite(number) THEN number END
                  AS funding_amount)
FROM numbers
