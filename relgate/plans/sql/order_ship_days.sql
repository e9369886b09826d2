WITH o AS (SELECT o_orderkey, max(o_orderdate) AS d FROM orders WHERE o_orderdate IS NOT NULL GROUP BY o_orderkey)
SELECT o.o_orderkey, CAST(max(date_diff('day', CAST(o.d AS DATE), CAST(l.l_shipdate AS DATE))) AS INTEGER) AS ship_days
FROM o JOIN lineitem l ON l.l_orderkey = o.o_orderkey WHERE l.l_shipdate IS NOT NULL
GROUP BY o.o_orderkey
