WITH last_rel AS (SELECT release_id, max(batch_id) AS batch_id FROM pub_release GROUP BY release_id),
cur AS (SELECT DISTINCT r.* FROM pub_release r JOIN last_rel m ON r.release_id = m.release_id AND r.batch_id = m.batch_id)
SELECT release_id, book_id, released_at, quantity, publisher, batch_id FROM cur
