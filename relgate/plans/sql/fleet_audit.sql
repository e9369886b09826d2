WITH last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
cur AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id)
SELECT 'pk_fleet_department' AS rule, count(*) AS violations FROM fleet_department
 WHERE dept_id IS NULL OR dept_id IN (SELECT dept_id FROM fleet_department GROUP BY dept_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_fleet_employee', count(*) FROM fleet_employee
 WHERE employee_id IS NULL OR employee_id IN (SELECT employee_id FROM fleet_employee GROUP BY employee_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_fleet_vehicle', count(*) FROM fleet_vehicle
 WHERE vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM fleet_vehicle GROUP BY vehicle_id HAVING count(*) > 1)
UNION ALL SELECT 'fk_assignment_employee', count(*) FROM cur a
 WHERE a.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_employee e WHERE e.employee_id = a.employee_id)
UNION ALL SELECT 'fk_assignment_vehicle', count(*) FROM cur a
 WHERE a.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_vehicle v WHERE v.vehicle_id = a.vehicle_id)
UNION ALL SELECT 'rule_make_min_year', count(*) FROM fleet_vehicle WHERE make = 'Toyota' AND build_year < 2006
UNION ALL SELECT 'rule_department_make', count(*) FROM cur a
 WHERE EXISTS (SELECT 1 FROM fleet_employee e JOIN fleet_department d ON d.dept_id = e.dept_id
               WHERE e.employee_id = a.employee_id AND d.dept_name = 'Ngoại thành')
   AND EXISTS (SELECT 1 FROM fleet_vehicle v WHERE v.vehicle_id = a.vehicle_id AND v.make <> 'Toyota')
