WITH v AS (
    SELECT 'fleet_employee' AS table_name, employee_id AS key_value, 'pay_factor' AS column_name,
           CAST(pay_factor AS VARCHAR) AS raw, 2 AS int_digits FROM fleet_employee WHERE pay_factor IS NOT NULL
    UNION ALL
    SELECT 'pub_author', author_id, 'phone', phone, 8 FROM pub_author WHERE phone IS NOT NULL),
p AS (SELECT *, regexp_full_match(raw, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS is_num FROM v),
r AS (SELECT *, CASE WHEN is_num THEN round(TRY_CAST(raw AS DECIMAL(38, 10)), 2) END AS rounded FROM p)
SELECT table_name, key_value, column_name, raw,
       CAST(CASE WHEN is_num AND rounded IS NOT NULL AND abs(rounded) < pow(10, int_digits) THEN rounded END AS DECIMAL(10, 2)) AS value,
       CASE WHEN NOT is_num THEN 'not_a_number'
            WHEN rounded IS NULL OR abs(rounded) >= pow(10, int_digits) THEN 'overflow' END AS issue
FROM r
