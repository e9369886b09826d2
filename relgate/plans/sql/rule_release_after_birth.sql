WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
cur AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id)
SELECT DISTINCT r.release_id, a.author_id
FROM cur r JOIN pub_author_book ab ON ab.book_id = r.book_id
JOIN pub_author a ON a.author_id = ab.author_id
WHERE r.released_at <= a.born_at
