-- rows occurring more than once, identical in every column
SELECT id, customer_id, inventory_id, quantity, date, count(*)::BIGINT AS occurrences
FROM purchases GROUP BY ALL HAVING count(*) > 1
