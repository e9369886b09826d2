WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id)
SELECT assignment_id, employee_id, vehicle_id,
       CAST(date_diff('day', CAST(departed_at AS DATE), DATE '2010-01-01') AS INTEGER) AS days_out
FROM cur
WHERE returned_at IS NULL AND departed_at IS NOT NULL AND departed_at <= TIMESTAMP '2010-01-01 00:00:00'
  AND date_diff('day', CAST(departed_at AS DATE), DATE '2010-01-01') > 10
