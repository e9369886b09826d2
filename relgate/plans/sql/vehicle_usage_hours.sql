WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id),
t AS (SELECT vehicle_id, assignment_id,
             (departed_at IS NOT NULL AND returned_at IS NOT NULL AND returned_at >= departed_at) AS done,
             date_diff('microsecond', departed_at, returned_at) AS us
      FROM cur)
SELECT v.vehicle_id, count(t.assignment_id) AS trips,
       count(CASE WHEN t.done THEN 1 END) AS completed,
       CAST(coalesce(sum(CASE WHEN t.done THEN t.us END), 0) AS DOUBLE) / 3600000000.0 AS hours
FROM fleet_vehicle v LEFT JOIN t ON t.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_id
