WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
cur AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id),
credit AS (SELECT DISTINCT r.publisher, ab.author_id, r.release_id
           FROM cur r JOIN pub_book b ON b.book_id = r.book_id
           JOIN pub_author_book ab ON ab.book_id = r.book_id
           JOIN pub_author a ON a.author_id = ab.author_id
           WHERE r.publisher IS NOT NULL),
cnt AS (SELECT publisher, author_id, count(*) AS release_count FROM credit GROUP BY publisher, author_id),
mx AS (SELECT publisher, max(release_count) AS m FROM cnt GROUP BY publisher)
SELECT c.publisher, c.author_id, a.name, CAST(c.release_count AS BIGINT) AS release_count
FROM cnt c JOIN mx ON c.publisher = mx.publisher AND c.release_count = mx.m
JOIN pub_author a ON a.author_id = c.author_id
