WITH k AS (
    SELECT 'pub_author' AS table_name, author_id AS key_value FROM pub_author
    UNION ALL SELECT 'pub_book', book_id FROM pub_book
    UNION ALL SELECT 'pub_author_book', CASE WHEN author_id IS NOT NULL AND book_id IS NOT NULL THEN author_id || '/' || book_id END FROM pub_author_book
    UNION ALL SELECT 'fleet_department', dept_id FROM fleet_department
    UNION ALL SELECT 'fleet_employee', employee_id FROM fleet_employee
    UNION ALL SELECT 'fleet_vehicle', vehicle_id FROM fleet_vehicle
    UNION ALL SELECT 'lib_reader', reader_id FROM lib_reader
    UNION ALL SELECT 'lib_book', book_id FROM lib_book)
SELECT table_name, key_value, count(*) AS row_count FROM k
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
