WITH last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
cur AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
last_l AS (SELECT rental_id, book_id, max(batch_id) AS batch_id FROM lib_rental_line GROUP BY rental_id, book_id),
curl AS (SELECT DISTINCT l.rental_id, l.book_id, l.batch_id FROM lib_rental_line l
         JOIN last_l m ON l.rental_id = m.rental_id AND l.book_id = m.book_id AND l.batch_id = m.batch_id
         WHERE l.change = 'I')
SELECT rental_id, reader_id, rented_at, returned_at, declared_count, batch_id FROM cur
