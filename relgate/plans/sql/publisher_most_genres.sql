WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
cur AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id),
g AS (SELECT r.publisher, count(DISTINCT b.genre) AS genre_count
      FROM cur r JOIN pub_book b ON r.book_id = b.book_id GROUP BY r.publisher)
SELECT publisher, CAST(genre_count AS BIGINT) AS genre_count
FROM g ORDER BY genre_count DESC, publisher ASC NULLS LAST LIMIT 1
