-- failed or stopped runs that published tables, in publish order
WITH u AS (SELECT DISTINCT * FROM dataset_uploads)
SELECT r.run_id, CASE WHEN exit_code IS NULL THEN 'stopped' ELSE 'failed' END AS status,
       list(table_name ORDER BY created_at, upload_id) AS tables
FROM runs r JOIN u ON r.run_id = u.run_id
WHERE exit_code IS NULL OR exit_code <> 0
GROUP BY r.run_id, exit_code
