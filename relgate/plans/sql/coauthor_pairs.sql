WITH l AS (SELECT DISTINCT author_id, book_id FROM pub_author_book WHERE book_id IS NOT NULL AND author_id IS NOT NULL)
SELECT x.author_id AS author_a, y.author_id AS author_b, count(DISTINCT x.book_id) AS shared_books
FROM l x JOIN l y ON x.book_id = y.book_id AND x.author_id < y.author_id
GROUP BY x.author_id, y.author_id
