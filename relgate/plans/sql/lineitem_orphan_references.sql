SELECT 'l_orderkey' AS column_name, l_orderkey AS value, count(*) AS row_count FROM lineitem l
 WHERE l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey) GROUP BY l_orderkey
UNION ALL SELECT 'l_partkey', l_partkey, count(*) FROM lineitem l
 WHERE l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM part p WHERE p.p_partkey = l.l_partkey) GROUP BY l_partkey
UNION ALL SELECT 'l_suppkey', l_suppkey, count(*) FROM lineitem l
 WHERE l_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supplier s WHERE s.s_suppkey = l.l_suppkey) GROUP BY l_suppkey
