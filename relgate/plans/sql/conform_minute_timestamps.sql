WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
rel AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id),
last_a AS (SELECT assignment_id, max(batch_id) AS batch_id FROM fleet_assignment GROUP BY assignment_id),
trip AS (SELECT DISTINCT a.* FROM fleet_assignment a JOIN last_a m ON a.assignment_id = m.assignment_id AND a.batch_id = m.batch_id),
last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
rent AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
v AS (
    SELECT 'pub_author' AS table_name, author_id AS key_value, 'born_at' AS column_name, born_at AS raw FROM pub_author
    UNION ALL SELECT 'pub_release', release_id, 'released_at', released_at FROM rel
    UNION ALL SELECT 'fleet_employee', employee_id, 'hired_at', hired_at FROM fleet_employee
    UNION ALL SELECT 'fleet_assignment', assignment_id, 'departed_at', departed_at FROM trip
    UNION ALL SELECT 'fleet_assignment', assignment_id, 'returned_at', returned_at FROM trip
    UNION ALL SELECT 'lib_reader', reader_id, 'born_at', born_at FROM lib_reader
    UNION ALL SELECT 'lib_rental', rental_id, 'rented_at', rented_at FROM rent
    UNION ALL SELECT 'lib_rental', rental_id, 'returned_at', returned_at FROM rent),
r AS (SELECT *, make_timestamp(CAST(floor((epoch_us(raw) + 30000000) / 60000000.0) AS BIGINT) * 60000000) AS rounded
      FROM v WHERE raw IS NOT NULL)
SELECT table_name, key_value, column_name, raw, rounded,
       (rounded < TIMESTAMP '1900-01-01 00:00:00' OR rounded > TIMESTAMP '2079-06-06 23:59:00') AS out_of_range
FROM r
