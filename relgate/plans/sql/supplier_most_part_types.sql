SELECT l.l_suppkey, count(DISTINCT p.p_type) AS type_count
FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
GROUP BY l.l_suppkey ORDER BY type_count DESC, l.l_suppkey ASC NULLS LAST LIMIT 1
