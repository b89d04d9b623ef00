-- validity history of each customer's values
WITH once AS (SELECT DISTINCT change_id, customer_id, op, name, city, changed_at FROM customer_updates),
nexted AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to FROM once)
SELECT customer_id, change_id, name, city, changed_at AS valid_from, valid_to FROM nexted WHERE op = 'upsert'
