-- customers merged with the change feed: the latest change per customer wins, deletes remove it;
-- untouched customers keep their smallest base row (name, then city, nulls first)
WITH base AS (
    SELECT id, name, city FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST, city NULLS FIRST) AS rn
        FROM customers) WHERE rn = 1),
won AS (
    SELECT customer_id, change_id, op, name, city FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM customer_updates)) WHERE rn = 1)
SELECT coalesce(b.id, w.customer_id) AS id,
       CASE WHEN w.op IS NULL THEN b.name ELSE w.name END AS name,
       CASE WHEN w.op IS NULL THEN b.city ELSE w.city END AS city,
       w.change_id AS last_change_id
FROM base b FULL OUTER JOIN won w ON b.id = w.customer_id
WHERE w.op IS NULL OR w.op = 'upsert'
