WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id)
SELECT a.assignment_id FROM cur a
WHERE EXISTS (SELECT 1 FROM fleet_employee e JOIN fleet_department d ON d.dept_id = e.dept_id
              WHERE e.employee_id = a.employee_id AND d.dept_name = 'Ngoại thành')
  AND EXISTS (SELECT 1 FROM fleet_vehicle v WHERE v.vehicle_id = a.vehicle_id AND v.make <> 'Toyota')
