-- customer state at 2019-04-01 from the change feed
SELECT customer_id, name, city, change_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM customer_updates)
    WHERE changed_at <= TIMESTAMP '2019-04-01 00:00:00')
WHERE rn = 1 AND op = 'upsert'
