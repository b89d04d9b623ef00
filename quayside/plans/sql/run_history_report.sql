-- every run: status, duration and what it published
WITH u AS (SELECT DISTINCT * FROM dataset_uploads),
per_run AS (SELECT run_id, count(DISTINCT table_name) AS t, sum(rows) AS r, sum(bytes) AS b FROM u GROUP BY run_id)
SELECT runs.run_id, runtime, CASE WHEN exit_code IS NULL THEN 'stopped' WHEN exit_code = 0 THEN 'ok' ELSE 'failed' END AS status,
       (date_diff('microsecond', started_at, ended_at) / 1000000.0)::DOUBLE AS duration_s,
       coalesce(t, 0)::BIGINT AS tables_published, coalesce(r, 0)::BIGINT AS rows_published,
       coalesce(b, 0)::BIGINT AS bytes_published
FROM runs LEFT JOIN per_run USING (run_id)
