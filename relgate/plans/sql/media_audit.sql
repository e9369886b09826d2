WITH mc AS (SELECT c_custkey AS customer_id, c_name AS name,
                   CASE WHEN c_acctbal > 8000 THEN 'VIP' WHEN c_acctbal >= 0 THEN 'REGULAR' END AS tier FROM customer),
mi AS (SELECT p_partkey AS item_id, p_name AS title, CASE WHEN p_type = 'ECONOMY' THEN NULL ELSE p_type END AS genre FROM part),
mr AS (SELECT o_orderkey AS rental_id, o_custkey AS customer_id, o_orderdate AS rented_at,
              CAST(1 + o_orderkey % 7 AS INTEGER) AS quantity FROM orders),
ml AS (SELECT DISTINCT l_orderkey AS rental_id, l_partkey AS item_id FROM lineitem)
SELECT 'pk_media_customer' AS rule, count(*) AS violations FROM mc
 WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM mc GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_media_item', count(*) FROM mi
 WHERE item_id IS NULL OR item_id IN (SELECT item_id FROM mi GROUP BY item_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_media_rental', count(*) FROM mr
 WHERE rental_id IS NULL OR rental_id IN (SELECT rental_id FROM mr GROUP BY rental_id HAVING count(*) > 1)
UNION ALL SELECT 'pk_media_rental_line', count(*) FROM ml WHERE rental_id IS NULL OR item_id IS NULL
UNION ALL SELECT 'fk_rental_customer', count(*) FROM mr r
 WHERE r.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mc c WHERE c.customer_id = r.customer_id)
UNION ALL SELECT 'fk_line_rental', count(*) FROM ml l
 WHERE l.rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mr r WHERE r.rental_id = l.rental_id)
UNION ALL SELECT 'fk_line_item', count(*) FROM ml l
 WHERE l.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mi i WHERE i.item_id = l.item_id)
UNION ALL SELECT 'rule_genre_in_domain', count(*) FROM mi
 WHERE genre IS NOT NULL AND genre NOT IN ('ca nhạc', 'phim hành động', 'phim tình cảm', 'phim hoạt hình')
UNION ALL SELECT 'rule_bulk_needs_vip', count(*) FROM mr r WHERE r.quantity > 5
 AND EXISTS (SELECT 1 FROM mc c WHERE c.customer_id = r.customer_id AND c.tier <> 'VIP')
