-- final customer state after the whole change stream
SELECT customer_id, name, city, changed_at, change_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM customer_updates))
WHERE rn = 1 AND op = 'upsert'
