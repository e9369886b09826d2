WITH mc AS (SELECT c_custkey AS customer_id, c_name AS name,
                   CASE WHEN c_acctbal > 8000 THEN 'VIP' WHEN c_acctbal >= 0 THEN 'REGULAR' END AS tier FROM customer),
mi AS (SELECT p_partkey AS item_id, p_name AS title, CASE WHEN p_type = 'ECONOMY' THEN NULL ELSE p_type END AS genre FROM part),
mr AS (SELECT o_orderkey AS rental_id, o_custkey AS customer_id, o_orderdate AS rented_at,
              CAST(1 + o_orderkey % 7 AS INTEGER) AS quantity FROM orders),
ml AS (SELECT DISTINCT l_orderkey AS rental_id, l_partkey AS item_id FROM lineitem)
SELECT c.customer_id, c.name FROM mc c
WHERE EXISTS (SELECT 1 FROM mr r JOIN ml l ON l.rental_id = r.rental_id JOIN mi i ON i.item_id = l.item_id
              WHERE r.customer_id = c.customer_id AND r.quantity > 3 AND i.genre = 'phim tình cảm')
