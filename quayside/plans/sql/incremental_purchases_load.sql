-- purchases whose valid day is after the cursor 2019-06-30
SELECT id, customer_id, inventory_id, quantity, date FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM purchases)
WHERE day > DATE '2019-06-30'
