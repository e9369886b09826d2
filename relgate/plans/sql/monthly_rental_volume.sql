WITH last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
cur AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
last_l AS (SELECT rental_id, book_id, max(batch_id) AS batch_id FROM lib_rental_line GROUP BY rental_id, book_id),
curl AS (SELECT DISTINCT l.rental_id, l.book_id, l.batch_id FROM lib_rental_line l
         JOIN last_l m ON l.rental_id = m.rental_id AND l.book_id = m.book_id AND l.batch_id = m.batch_id
         WHERE l.change = 'I'),
m AS (SELECT rental_id, reader_id, CAST(date_trunc('month', rented_at) AS DATE) AS month FROM cur WHERE rented_at IS NOT NULL),
lm AS (SELECT m.month, count(*) AS lines FROM curl l JOIN m ON m.rental_id = l.rental_id GROUP BY m.month)
SELECT m.month, count(*) AS rentals, CAST(coalesce(max(lm.lines), 0) AS BIGINT) AS lines, count(DISTINCT m.reader_id) AS readers
FROM m LEFT JOIN lm ON lm.month = m.month GROUP BY m.month
