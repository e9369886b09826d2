WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
cur AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id)
SELECT a.author_id, a.name, a.phone
FROM pub_author a
WHERE EXISTS (
    SELECT 1 FROM pub_author_book ab
    JOIN pub_book b ON b.book_id = ab.book_id
    JOIN cur r ON r.book_id = b.book_id
    WHERE ab.author_id = a.author_id AND b.genre = 'Văn học' AND r.publisher = 'Trẻ')
