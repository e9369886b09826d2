WITH seen AS (
  SELECT max(batch_id) AS last FROM (SELECT batch_id FROM lib_rental UNION ALL SELECT batch_id FROM lib_rental_line)
),
slips AS (
  SELECT rental_id, declared_count, batch_id FROM lib_rental
  UNION SELECT rental_id, declared_count, batch_id FROM lib_rental_next, seen WHERE last IS NULL OR batch_id > last
),
lines AS (
  SELECT rental_id, book_id, change, batch_id FROM lib_rental_line
  UNION SELECT rental_id, book_id, change, batch_id FROM lib_rental_line_next, seen WHERE last IS NULL OR batch_id > last
),
moments AS (SELECT rental_id, batch_id FROM slips UNION SELECT rental_id, batch_id FROM lines),
held AS (
  SELECT rental_id, batch_id, count(*) FILTER (state = 'I') AS line_count
  FROM (
    SELECT m.rental_id, m.batch_id, l.book_id, arg_max(coalesce(l.change, ''), l.batch_id) AS state
    FROM moments m JOIN lines l ON l.rental_id = m.rental_id AND l.batch_id <= m.batch_id
    GROUP BY ALL
  )
  GROUP BY ALL
),
states AS (
  SELECT h.rental_id, h.batch_id, h.line_count, s.declared_count,
         coalesce(h.line_count > 0 AND s.declared_count <> h.line_count, false) AS wrong
  FROM held h ASOF LEFT JOIN slips s ON s.rental_id = h.rental_id AND s.batch_id <= h.batch_id
),
begins AS (
  SELECT * FROM states
  QUALIFY wrong AND NOT coalesce(lag(wrong) OVER (PARTITION BY rental_id ORDER BY batch_id), false)
),
stretches AS (
  SELECT b.*, (SELECT min(s.batch_id) FROM states s WHERE s.rental_id = b.rental_id AND s.batch_id > b.batch_id AND NOT s.wrong) AS until_batch
  FROM begins b
)
SELECT rental_id, batch_id AS from_batch, until_batch, declared_count, line_count,
       (SELECT count(DISTINCT l.batch_id) FROM lines l
        WHERE l.batch_id >= t.batch_id AND (t.until_batch IS NULL OR l.batch_id < t.until_batch)) AS line_batches
FROM stretches t
