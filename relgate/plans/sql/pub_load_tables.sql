WITH a AS (SELECT *, author_id IS NULL OR count(*) OVER (PARTITION BY author_id) > 1 AS q FROM pub_author),
b AS (SELECT *, book_id IS NULL OR count(*) OVER (PARTITION BY book_id) > 1 AS q FROM pub_book),
l AS (SELECT author_id, book_id, count(*) AS n FROM pub_author_book GROUP BY author_id, book_id)
SELECT 'pub_author' AS table_name, count(*) AS rows_read, count(CASE WHEN NOT q THEN 1 END) AS rows_written,
       count(CASE WHEN q THEN 1 END) AS rows_quarantined,
       count(CASE WHEN NOT q AND (coalesce(length(rtrim(name, ' ')) > 40, false) OR coalesce(length(rtrim(address, ' ')) > 100, false) OR (phone IS NOT NULL AND (NOT regexp_full_match(phone, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') OR TRY_CAST(phone AS DECIMAL(38,10)) IS NULL OR abs(round(TRY_CAST(phone AS DECIMAL(38,10)), 2)) >= 100000000)) OR (born_at IS NOT NULL AND (make_timestamp(CAST(floor((epoch_us(born_at) + 30000000) / 60000000.0) AS BIGINT) * 60000000) < TIMESTAMP '1900-01-01 00:00:00' OR make_timestamp(CAST(floor((epoch_us(born_at) + 30000000) / 60000000.0) AS BIGINT) * 60000000) > TIMESTAMP '2079-06-06 23:59:00'))) THEN 1 END) AS rows_flagged
FROM a
UNION ALL
SELECT 'pub_book', count(*), count(CASE WHEN NOT q THEN 1 END), count(CASE WHEN q THEN 1 END),
       count(CASE WHEN NOT q AND (coalesce(length(rtrim(title, ' ')) > 40, false) OR coalesce(length(rtrim(genre, ' ')) > 40, false)) THEN 1 END) FROM b
UNION ALL
SELECT 'pub_author_book', CAST(sum(n) AS BIGINT),
       count(CASE WHEN author_id IS NOT NULL AND book_id IS NOT NULL THEN 1 END),
       CAST(sum(CASE WHEN author_id IS NULL OR book_id IS NULL THEN n ELSE n - 1 END) AS BIGINT), 0
FROM l
