-- purchases passing the declared types and ranges, date typed
SELECT id, customer_id, inventory_id, quantity, day AS date FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM purchases)
WHERE customer_id IS NOT NULL AND inventory_id BETWEEN 1 AND 6 AND quantity BETWEEN 1 AND 5 AND day IS NOT NULL
