WITH c AS (SELECT cu.c_custkey, cu.c_name, count(*) AS order_count FROM customer cu JOIN orders o ON o.o_custkey = cu.c_custkey
           GROUP BY cu.c_custkey, cu.c_name),
k AS (SELECT c.*, 1 + (SELECT count(*) FROM c c2 WHERE c2.order_count > c.order_count) AS rk FROM c)
SELECT c_custkey, c_name, order_count, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10
