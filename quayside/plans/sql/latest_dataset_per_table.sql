-- latest upload per table name among successful runs
SELECT table_name, upload_id, dataset_id, run_id, rows, created_at FROM (
    SELECT u.*, row_number() OVER (PARTITION BY table_name ORDER BY created_at DESC, upload_id DESC) AS rn
    FROM dataset_uploads u JOIN runs r USING (run_id) WHERE r.exit_code = 0)
WHERE rn = 1
