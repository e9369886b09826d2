WITH mc AS (SELECT c_custkey AS customer_id, c_name AS name,
                   CASE WHEN c_acctbal > 8000 THEN 'VIP' WHEN c_acctbal >= 0 THEN 'REGULAR' END AS tier FROM customer),
mi AS (SELECT p_partkey AS item_id, p_name AS title, CASE WHEN p_type = 'ECONOMY' THEN NULL ELSE p_type END AS genre FROM part),
mr AS (SELECT o_orderkey AS rental_id, o_custkey AS customer_id, o_orderdate AS rented_at,
              CAST(1 + o_orderkey % 7 AS INTEGER) AS quantity FROM orders),
ml AS (SELECT DISTINCT l_orderkey AS rental_id, l_partkey AS item_id FROM lineitem)
SELECT 'media_customer' AS table_name, count(*) AS row_count,
       count(CASE WHEN customer_id IS NULL OR customer_id IN (SELECT customer_id FROM mc GROUP BY customer_id HAVING count(*) > 1) THEN 1 END) AS key_violations FROM mc
UNION ALL SELECT 'media_item', count(*),
       count(CASE WHEN item_id IS NULL OR item_id IN (SELECT item_id FROM mi GROUP BY item_id HAVING count(*) > 1) THEN 1 END) FROM mi
UNION ALL SELECT 'media_rental', count(*),
       count(CASE WHEN rental_id IS NULL OR rental_id IN (SELECT rental_id FROM mr GROUP BY rental_id HAVING count(*) > 1) THEN 1 END) FROM mr
UNION ALL SELECT 'media_rental_line', count(*), count(CASE WHEN rental_id IS NULL OR item_id IS NULL THEN 1 END) FROM ml
