WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
rel AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id),
last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
trip AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id),
last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
rent AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
last_l AS (SELECT rental_id, book_id, max(batch_id) AS batch_id FROM lib_rental_line GROUP BY rental_id, book_id),
line AS (SELECT DISTINCT l.rental_id, l.book_id FROM lib_rental_line l
         JOIN last_l m ON l.rental_id = m.rental_id AND l.book_id = m.book_id AND l.batch_id = m.batch_id WHERE l.change = 'I'),
v AS (
    SELECT 'pub_author_book' AS child_table, 'author_id' AS child_column, author_id AS value FROM pub_author_book x
     WHERE author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_author a WHERE a.author_id = x.author_id)
    UNION ALL SELECT 'pub_author_book', 'book_id', book_id FROM pub_author_book x
     WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_book b WHERE b.book_id = x.book_id)
    UNION ALL SELECT 'pub_release', 'book_id', book_id FROM rel x
     WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_book b WHERE b.book_id = x.book_id)
    UNION ALL SELECT 'fleet_assignment', 'employee_id', employee_id FROM trip x
     WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_employee e WHERE e.employee_id = x.employee_id)
    UNION ALL SELECT 'fleet_assignment', 'vehicle_id', vehicle_id FROM trip x
     WHERE vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_vehicle e WHERE e.vehicle_id = x.vehicle_id)
    UNION ALL SELECT 'lib_rental', 'reader_id', reader_id FROM rent x
     WHERE reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lib_reader d WHERE d.reader_id = x.reader_id)
    UNION ALL SELECT 'lib_rental_line', 'rental_id', rental_id FROM line x
     WHERE NOT EXISTS (SELECT 1 FROM rent r WHERE r.rental_id = x.rental_id)
    UNION ALL SELECT 'lib_rental_line', 'book_id', book_id FROM line x
     WHERE NOT EXISTS (SELECT 1 FROM lib_book b WHERE b.book_id = x.book_id))
SELECT child_table, child_column, value, count(*) AS row_count FROM v GROUP BY child_table, child_column, value
