WITH ct AS (SELECT DISTINCT o.o_custkey, p.p_type FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
            JOIN part p ON p.p_partkey = l.l_partkey)
SELECT c.c_custkey, c.c_name FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT p_type FROM part WHERE p_type IS NOT NULL) t
                  WHERE NOT EXISTS (SELECT 1 FROM ct WHERE ct.o_custkey = c.c_custkey AND ct.p_type = t.p_type))
