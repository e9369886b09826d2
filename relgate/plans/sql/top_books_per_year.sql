WITH last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
cur AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
last_l AS (SELECT rental_id, book_id, max(batch_id) AS batch_id FROM lib_rental_line GROUP BY rental_id, book_id),
curl AS (SELECT DISTINCT l.rental_id, l.book_id, l.batch_id FROM lib_rental_line l
         JOIN last_l m ON l.rental_id = m.rental_id AND l.book_id = m.book_id AND l.batch_id = m.batch_id
         WHERE l.change = 'I'),
c AS (SELECT year(r.rented_at) AS year, l.book_id, count(*) AS line_count
      FROM curl l JOIN cur r ON r.rental_id = l.rental_id WHERE r.rented_at IS NOT NULL
      GROUP BY year(r.rented_at), l.book_id),
k AS (SELECT c.*, 1 + (SELECT count(*) FROM c c2 WHERE c2.year = c.year AND c2.line_count > c.line_count) AS rk FROM c)
SELECT CAST(year AS INTEGER) AS year, book_id, line_count, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10
