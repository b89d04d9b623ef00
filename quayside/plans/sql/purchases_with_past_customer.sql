-- every purchase with the values that its customer's last change before the end of the purchase day set
WITH moments AS (
  SELECT customer_id, changed_at, max(change_id) AS change_id FROM customer_updates GROUP BY ALL
), deciding AS (
  SELECT DISTINCT m.*, u.op, u.name, u.city FROM moments m JOIN customer_updates u USING (customer_id, changed_at, change_id)
), bought AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END + INTERVAL 1 DAY AS day_end
  FROM purchases
)
SELECT b.id, b.customer_id, b.inventory_id, b.quantity, b.date,
  CASE WHEN d.op = 'upsert' THEN d.name END AS name,
  CASE WHEN d.op = 'upsert' THEN d.city END AS city,
  CASE WHEN d.op = 'upsert' THEN d.change_id END AS change_id
FROM bought b ASOF LEFT JOIN deciding d ON b.customer_id = d.customer_id AND b.day_end > d.changed_at
