WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id)
SELECT d.dept_name, v.make, count(*) AS trips, count(DISTINCT a.employee_id) AS drivers
FROM cur a JOIN fleet_employee e ON e.employee_id = a.employee_id
JOIN fleet_department d ON d.dept_id = e.dept_id
JOIN fleet_vehicle v ON v.vehicle_id = a.vehicle_id
GROUP BY d.dept_name, v.make
