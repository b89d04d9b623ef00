-- customer and instant shared by several distinct changes
SELECT customer_id, changed_at, list_sort(list(DISTINCT change_id)) AS change_ids
FROM customer_updates GROUP BY customer_id, changed_at HAVING count(DISTINCT change_id) >= 2
