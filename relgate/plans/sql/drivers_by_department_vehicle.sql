WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id)
SELECT e.employee_id, e.name FROM fleet_employee e
WHERE e.dept_id IN (SELECT dept_id FROM fleet_department WHERE dept_name = 'Nội thành')
  AND e.employee_id IN (SELECT a.employee_id FROM cur a JOIN fleet_vehicle v ON v.vehicle_id = a.vehicle_id
                        WHERE v.make = 'Toyota' AND v.seats = 4)
