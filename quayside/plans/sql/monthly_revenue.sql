-- purchases at the last price updated before the end of their day
WITH r AS (
  SELECT DISTINCT record_id, payload FROM resource_records
  WHERE resource = 'inventory' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
p AS (
  SELECT record_id, (payload ->> '$.id')::BIGINT AS item, (payload ->> '$.price')::DOUBLE AS price,
         try_cast(replace(payload ->> '$.updated', 'Z', '') AS TIMESTAMP) AS updated
  FROM r WHERE json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(payload, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND regexp_full_match(payload ->> '$.updated', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')),
d AS (
  SELECT inventory_id, try_cast(date AS DATE) AS day, count(*) AS n, sum(quantity) AS units
  FROM purchases WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND try_cast(date AS DATE) IS NOT NULL GROUP BY ALL),
v AS (
  SELECT d.*, (SELECT arg_max(price, (updated, record_id)) FROM p WHERE item = inventory_id AND updated < day + INTERVAL 1 DAY) AS price FROM d)
SELECT inventory_id, strftime(day, '%Y-%m') AS month, sum(n)::BIGINT AS purchases,
       coalesce(sum(n) FILTER (price IS NULL), 0)::BIGINT AS unpriced, sum(units * price) AS revenue
FROM v GROUP BY ALL
