WITH last_r AS (SELECT rental_id, max(batch_id) AS batch_id FROM lib_rental GROUP BY rental_id),
cur AS (SELECT DISTINCT r.* FROM lib_rental r JOIN last_r m ON r.rental_id = m.rental_id AND r.batch_id = m.batch_id),
last_l AS (SELECT rental_id, book_id, max(batch_id) AS batch_id FROM lib_rental_line GROUP BY rental_id, book_id),
curl AS (SELECT DISTINCT l.rental_id, l.book_id, l.batch_id FROM lib_rental_line l
         JOIN last_l m ON l.rental_id = m.rental_id AND l.book_id = m.book_id AND l.batch_id = m.batch_id
         WHERE l.change = 'I'),
n AS (SELECT rental_id, count(*) AS line_count FROM curl GROUP BY rental_id)
SELECT 'pk_lib_reader' AS rule, count(*) AS violations FROM lib_reader
 WHERE reader_id IS NULL OR reader_id IN (SELECT reader_id FROM lib_reader GROUP BY reader_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_lib_book', count(*) FROM lib_book
 WHERE book_id IS NULL OR book_id IN (SELECT book_id FROM lib_book GROUP BY book_id HAVING count(*) > 1)
UNION ALL SELECT 'fk_rental_reader', count(*) FROM cur r
 WHERE r.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lib_reader d WHERE d.reader_id = r.reader_id)
UNION ALL SELECT 'fk_line_rental', count(*) FROM curl l WHERE NOT EXISTS (SELECT 1 FROM cur r WHERE r.rental_id = l.rental_id)
UNION ALL SELECT 'fk_line_book', count(*) FROM curl l WHERE NOT EXISTS (SELECT 1 FROM lib_book b WHERE b.book_id = l.book_id)
UNION ALL SELECT 'rule_max_rental_days', count(*) FROM cur
 WHERE date_diff('day', CAST(rented_at AS DATE), CAST(returned_at AS DATE)) > 10
UNION ALL SELECT 'rule_header_matches_lines', count(*) FROM cur r JOIN n ON n.rental_id = r.rental_id
 WHERE r.declared_count <> n.line_count
