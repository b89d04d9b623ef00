-- namespaces of runs older than 90 days before 2019-10-01 that still hold uploads
WITH u AS (SELECT DISTINCT * FROM dataset_uploads)
SELECT r.namespace, r.run_id, count(DISTINCT table_name)::BIGINT AS tables, sum(bytes)::BIGINT AS bytes
FROM runs r JOIN u ON r.run_id = u.run_id
WHERE r.started_at < TIMESTAMP '2019-10-01 00:00:00' - INTERVAL 90 DAY
GROUP BY r.namespace, r.run_id
