-- the change feed, whole
SELECT * FROM customer_updates
