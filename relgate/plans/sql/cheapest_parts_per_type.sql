SELECT p.p_type, p.p_partkey, p.p_retailprice FROM part p
WHERE p.p_type IS NOT NULL AND p.p_retailprice IS NOT NULL
  AND p.p_retailprice = (SELECT min(p2.p_retailprice) FROM part p2 WHERE p2.p_type = p.p_type)
