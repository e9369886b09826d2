WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id),
cnt AS (SELECT a.employee_id, count(*) AS n FROM cur a JOIN fleet_vehicle v ON v.vehicle_id = a.vehicle_id
        WHERE v.make = 'Toyota' GROUP BY a.employee_id),
j AS (SELECT e.dept_id, e.employee_id, e.name, c.n FROM cnt c JOIN fleet_employee e ON e.employee_id = c.employee_id
      WHERE e.dept_id IS NOT NULL)
SELECT dept_id, employee_id, name, CAST(n AS BIGINT) AS assignment_count FROM j
WHERE n = (SELECT min(n) FROM j j2 WHERE j2.dept_id = j.dept_id)
