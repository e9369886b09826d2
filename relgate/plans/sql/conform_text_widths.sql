WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
rel AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id),
last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
trip AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id),
v AS (
    SELECT 'pub_author' AS table_name, author_id AS key_value, 'name' AS column_name, name AS s, 40 AS w FROM pub_author
    UNION ALL SELECT 'pub_author', author_id, 'address', address, 100 FROM pub_author
    UNION ALL SELECT 'pub_book', book_id, 'title', title, 40 FROM pub_book
    UNION ALL SELECT 'pub_book', book_id, 'genre', genre, 40 FROM pub_book
    UNION ALL SELECT 'pub_release', release_id, 'publisher', publisher, 100 FROM rel
    UNION ALL SELECT 'fleet_employee', employee_id, 'name', name, 20 FROM fleet_employee
    UNION ALL SELECT 'fleet_department', dept_id, 'dept_name', dept_name, 25 FROM fleet_department
    UNION ALL SELECT 'fleet_vehicle', vehicle_id, 'make', make, 20 FROM fleet_vehicle
    UNION ALL SELECT 'fleet_assignment', assignment_id, 'destination', destination, 25 FROM trip
    UNION ALL SELECT 'lib_reader', reader_id, 'name', name, 30 FROM lib_reader
    UNION ALL SELECT 'lib_reader', reader_id, 'address', address, 30 FROM lib_reader
    UNION ALL SELECT 'lib_reader', reader_id, 'phone', phone, 15 FROM lib_reader
    UNION ALL SELECT 'lib_book', book_id, 'title', title, 25 FROM lib_book
    UNION ALL SELECT 'lib_book', book_id, 'genre', genre, 25 FROM lib_book
    UNION ALL SELECT 'lib_book', book_id, 'publisher', publisher, 30 FROM lib_book)
SELECT table_name, key_value, column_name, CAST(length(rtrim(s, ' ')) AS INTEGER) AS length
FROM v WHERE s IS NOT NULL AND length(rtrim(s, ' ')) > w
