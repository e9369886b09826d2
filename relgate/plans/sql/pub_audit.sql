WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
cur AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id)
SELECT 'pk_pub_author' AS rule, count(*) AS violations FROM pub_author
 WHERE author_id IS NULL OR author_id IN (SELECT author_id FROM pub_author GROUP BY author_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_pub_book', count(*) FROM pub_book
 WHERE book_id IS NULL OR book_id IN (SELECT book_id FROM pub_book GROUP BY book_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_pub_author_book', count(*) FROM pub_author_book x
 WHERE x.author_id IS NULL OR x.book_id IS NULL OR EXISTS (
   SELECT 1 FROM pub_author_book y WHERE y.author_id = x.author_id AND y.book_id = x.book_id
   GROUP BY y.author_id, y.book_id HAVING count(*) > 1)
UNION ALL SELECT 'fk_author_book_author', count(*) FROM pub_author_book x
 WHERE x.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_author a WHERE a.author_id = x.author_id)
UNION ALL SELECT 'fk_author_book_book', count(*) FROM pub_author_book x
 WHERE x.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_book b WHERE b.book_id = x.book_id)
UNION ALL SELECT 'fk_release_book', count(*) FROM cur r
 WHERE r.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_book b WHERE b.book_id = r.book_id)
UNION ALL SELECT 'rule_release_after_birth', count(*) FROM (
 SELECT DISTINCT r.release_id, a.author_id FROM cur r JOIN pub_author_book ab ON ab.book_id = r.book_id
 JOIN pub_author a ON a.author_id = ab.author_id WHERE r.released_at <= a.born_at)
UNION ALL SELECT 'rule_genre_exclusive_publisher', count(*) FROM cur r
 WHERE r.publisher <> 'Giáo dục' AND r.book_id IN (SELECT book_id FROM pub_book WHERE genre = 'Giáo khoa')
