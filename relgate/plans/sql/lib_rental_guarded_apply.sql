WITH bad AS (
    SELECT r.batch_id FROM lib_rental r
    WHERE r.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lib_reader d WHERE d.reader_id = r.reader_id)
    UNION
    SELECT r.batch_id FROM lib_rental r
    WHERE date_diff('day', CAST(r.rented_at AS DATE), CAST(r.returned_at AS DATE)) > 10),
ok AS (SELECT * FROM lib_rental WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
last_ok AS (SELECT rental_id, max(batch_id) AS batch_id FROM ok GROUP BY rental_id)
SELECT DISTINCT ok.rental_id, ok.reader_id, ok.rented_at, ok.returned_at, ok.declared_count, ok.batch_id
FROM ok JOIN last_ok m ON ok.rental_id = m.rental_id AND ok.batch_id = m.batch_id
