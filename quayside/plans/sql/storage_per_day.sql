-- distinct uploads, rows and bytes per day and table name
SELECT created_at::DATE AS day, table_name, count(*)::BIGINT AS uploads, sum(rows)::BIGINT AS rows, sum(bytes)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM dataset_uploads) GROUP BY day, table_name
