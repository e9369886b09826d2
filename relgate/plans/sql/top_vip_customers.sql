WITH mc AS (SELECT c_custkey AS customer_id, c_name AS name,
                   CASE WHEN c_acctbal > 8000 THEN 'VIP' WHEN c_acctbal >= 0 THEN 'REGULAR' END AS tier FROM customer),
mi AS (SELECT p_partkey AS item_id, p_name AS title, CASE WHEN p_type = 'ECONOMY' THEN NULL ELSE p_type END AS genre FROM part),
mr AS (SELECT o_orderkey AS rental_id, o_custkey AS customer_id, o_orderdate AS rented_at,
              CAST(1 + o_orderkey % 7 AS INTEGER) AS quantity FROM orders),
ml AS (SELECT DISTINCT l_orderkey AS rental_id, l_partkey AS item_id FROM lineitem),
t AS (SELECT c.customer_id, c.name, sum(r.quantity) AS total FROM mc c JOIN mr r ON r.customer_id = c.customer_id
      WHERE c.tier = 'VIP' GROUP BY c.customer_id, c.name)
SELECT customer_id, name, CAST(total AS BIGINT) AS total_quantity FROM t
WHERE total = (SELECT max(total) FROM t) OR (SELECT max(total) FROM t) IS NULL
