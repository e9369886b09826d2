WITH last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
cur AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
last_l AS (SELECT rental_id, book_id, max(batch_id) AS batch_id FROM lib_rental_line GROUP BY rental_id, book_id),
curl AS (SELECT DISTINCT l.rental_id, l.book_id, l.batch_id FROM lib_rental_line l
         JOIN last_l m ON l.rental_id = m.rental_id AND l.book_id = m.book_id AND l.batch_id = m.batch_id
         WHERE l.change = 'I'),
rs AS (SELECT reader_id, count(*) AS rentals,
              count(CASE WHEN date_diff('day', CAST(rented_at AS DATE), CAST(returned_at AS DATE)) > 10 THEN 1 END) AS overdue,
              count(CASE WHEN returned_at IS NULL THEN 1 END) AS open
       FROM cur GROUP BY reader_id),
ls AS (SELECT r.reader_id, count(*) AS lines FROM curl l JOIN cur r ON r.rental_id = l.rental_id GROUP BY r.reader_id),
gs AS (SELECT r.reader_id, count(DISTINCT b.genre) AS genres FROM curl l JOIN cur r ON r.rental_id = l.rental_id
       JOIN lib_book b ON b.book_id = l.book_id GROUP BY r.reader_id)
SELECT d.reader_id, CAST(coalesce(rs.rentals, 0) AS BIGINT) AS rentals, CAST(coalesce(ls.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(gs.genres, 0) AS BIGINT) AS genres, CAST(coalesce(rs.overdue, 0) AS BIGINT) AS overdue,
       CAST(coalesce(rs.open, 0) AS BIGINT) AS open
FROM lib_reader d LEFT JOIN rs ON rs.reader_id = d.reader_id LEFT JOIN ls ON ls.reader_id = d.reader_id
LEFT JOIN gs ON gs.reader_id = d.reader_id
