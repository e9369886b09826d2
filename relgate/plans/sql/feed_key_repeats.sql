WITH f AS (
    SELECT 'pub_release' AS table_name, release_id AS key_value, batch_id,
           md5(concat_ws('|', release_id, coalesce(book_id, '~'), coalesce(CAST(released_at AS VARCHAR), '~'),
                         coalesce(CAST(quantity AS VARCHAR), '~'), coalesce(publisher, '~'))) AS v
    FROM pub_release
    UNION ALL SELECT 'fleet_assignment', assignment_id, batch_id,
           md5(concat_ws('|', assignment_id, coalesce(employee_id, '~'), coalesce(vehicle_id, '~'),
                         coalesce(CAST(departed_at AS VARCHAR), '~'), coalesce(CAST(returned_at AS VARCHAR), '~'),
                         coalesce(destination, '~')))
    FROM fleet_assignment
    UNION ALL SELECT 'lib_rental', rental_id, batch_id,
           md5(concat_ws('|', rental_id, coalesce(reader_id, '~'), coalesce(CAST(rented_at AS VARCHAR), '~'),
                         coalesce(CAST(returned_at AS VARCHAR), '~'), coalesce(CAST(declared_count AS VARCHAR), '~')))
    FROM lib_rental
    UNION ALL SELECT 'lib_rental_line', rental_id || '/' || book_id, batch_id,
           md5(concat_ws('|', rental_id, book_id, coalesce(change, '~')))
    FROM lib_rental_line)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count, count(DISTINCT v) AS version_count
FROM f GROUP BY table_name, key_value HAVING count(*) > 1
