WITH d AS (SELECT *, dept_id IS NULL OR count(*) OVER (PARTITION BY dept_id) > 1 AS q FROM fleet_department),
e AS (SELECT *, employee_id IS NULL OR count(*) OVER (PARTITION BY employee_id) > 1 AS q FROM fleet_employee),
v AS (SELECT *, vehicle_id IS NULL OR count(*) OVER (PARTITION BY vehicle_id) > 1
                OR coalesce(make = 'Toyota' AND build_year < 2006, false) AS q FROM fleet_vehicle)
SELECT 'fleet_department' AS table_name, count(*) AS rows_read, count(CASE WHEN NOT q THEN 1 END) AS rows_written,
       count(CASE WHEN q THEN 1 END) AS rows_quarantined,
       count(CASE WHEN NOT q AND coalesce(length(rtrim(dept_name, ' ')) > 25, false) THEN 1 END) AS rows_flagged FROM d
UNION ALL
SELECT 'fleet_employee', count(*), count(CASE WHEN NOT q THEN 1 END), count(CASE WHEN q THEN 1 END),
       count(CASE WHEN NOT q AND (coalesce(length(rtrim(name, ' ')) > 20, false) OR (pay_factor IS NOT NULL AND (isnan(pay_factor) OR isinf(pay_factor) OR abs(round(CAST(CAST(pay_factor AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100)) OR (hired_at IS NOT NULL AND (make_timestamp(CAST(floor((epoch_us(hired_at) + 30000000) / 60000000.0) AS BIGINT) * 60000000) < TIMESTAMP '1900-01-01 00:00:00' OR make_timestamp(CAST(floor((epoch_us(hired_at) + 30000000) / 60000000.0) AS BIGINT) * 60000000) > TIMESTAMP '2079-06-06 23:59:00'))) THEN 1 END) FROM e
UNION ALL
SELECT 'fleet_vehicle', count(*), count(CASE WHEN NOT q THEN 1 END), count(CASE WHEN q THEN 1 END),
       count(CASE WHEN NOT q AND coalesce(length(rtrim(make, ' ')) > 20, false) THEN 1 END) FROM v
