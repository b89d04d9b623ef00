-- runs whose manifest differs from their uploads or cannot be read
WITH m AS (
    SELECT run_id,
           CASE WHEN json_valid(manifest) AND json_type(manifest) = 'OBJECT'
                     AND json_type(manifest, '$.tables') = 'ARRAY'
                     AND len(list_filter(json_extract(manifest, '$.tables[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
                THEN list_sort(list_distinct(json_extract_string(manifest, '$.tables[*]'))) END AS manifest_tables
    FROM runs WHERE manifest IS NOT NULL),
up AS (SELECT run_id, list_sort(list(DISTINCT table_name)) AS uploaded_tables FROM dataset_uploads GROUP BY run_id)
SELECT m.run_id, manifest_tables, coalesce(uploaded_tables, []::VARCHAR[]) AS uploaded_tables
FROM m LEFT JOIN up USING (run_id)
WHERE manifest_tables IS NULL OR manifest_tables IS DISTINCT FROM coalesce(uploaded_tables, []::VARCHAR[])
