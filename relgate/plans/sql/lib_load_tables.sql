WITH r AS (SELECT *, reader_id IS NULL OR count(*) OVER (PARTITION BY reader_id) > 1 AS q FROM lib_reader),
b AS (SELECT *, book_id IS NULL OR count(*) OVER (PARTITION BY book_id) > 1 AS q FROM lib_book)
SELECT 'lib_reader' AS table_name, count(*) AS rows_read, count(CASE WHEN NOT q THEN 1 END) AS rows_written,
       count(CASE WHEN q THEN 1 END) AS rows_quarantined,
       count(CASE WHEN NOT q AND (coalesce(length(rtrim(name, ' ')) > 30, false) OR coalesce(length(rtrim(address, ' ')) > 30, false) OR coalesce(length(rtrim(phone, ' ')) > 15, false) OR (born_at IS NOT NULL AND (make_timestamp(CAST(floor((epoch_us(born_at) + 30000000) / 60000000.0) AS BIGINT) * 60000000) < TIMESTAMP '1900-01-01 00:00:00' OR make_timestamp(CAST(floor((epoch_us(born_at) + 30000000) / 60000000.0) AS BIGINT) * 60000000) > TIMESTAMP '2079-06-06 23:59:00'))) THEN 1 END) AS rows_flagged
FROM r
UNION ALL
SELECT 'lib_book', count(*), count(CASE WHEN NOT q THEN 1 END), count(CASE WHEN q THEN 1 END),
       count(CASE WHEN NOT q AND (coalesce(length(rtrim(title, ' ')) > 25, false) OR coalesce(length(rtrim(genre, ' ')) > 25, false) OR coalesce(length(rtrim(publisher, ' ')) > 30, false)) THEN 1 END) FROM b
