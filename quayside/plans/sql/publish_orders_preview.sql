-- the ten orders with the smallest key
SELECT * FROM orders ORDER BY o_orderkey LIMIT 10
