WITH newest AS (SELECT DISTINCT * FROM fleet_assignment a
  WHERE batch_id = (SELECT max(batch_id) FROM fleet_assignment b WHERE b.assignment_id = a.assignment_id)),
booked AS (
  SELECT 'vehicle' AS resource, vehicle_id AS resource_id, assignment_id, departed_at, returned_at FROM newest
  UNION ALL SELECT 'employee', employee_id, assignment_id, departed_at, returned_at FROM newest)
SELECT a.resource, a.assignment_id, a.resource_id, count(*) AS clash_count
FROM booked a JOIN booked b ON a.resource = b.resource AND a.resource_id = b.resource_id
  AND a.assignment_id <> b.assignment_id AND a.departed_at < b.returned_at AND b.departed_at < a.returned_at
WHERE a.returned_at > a.departed_at AND b.returned_at > b.departed_at
GROUP BY ALL
