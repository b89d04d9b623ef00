-- per run with uploads: seconds from start to first and last registration and to its end
WITH u AS (SELECT DISTINCT * FROM dataset_uploads),
per_run AS (SELECT run_id, count(*)::BIGINT AS uploads, min(created_at) AS f, max(created_at) AS l FROM u GROUP BY run_id)
SELECT r.run_id, runtime,
       CASE WHEN exit_code IS NULL THEN 'stopped' WHEN exit_code = 0 THEN 'ok' ELSE 'failed' END AS status,
       uploads,
       (date_diff('microsecond', started_at, f) / 1000000.0)::DOUBLE AS first_publish_s,
       (date_diff('microsecond', started_at, l) / 1000000.0)::DOUBLE AS last_publish_s,
       (date_diff('microsecond', started_at, ended_at) / 1000000.0)::DOUBLE AS duration_s
FROM runs r JOIN per_run USING (run_id)
