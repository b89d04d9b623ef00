-- uploads whose label or run namespace breaks the agent_<run_id>[_<table>] naming
WITH u AS (SELECT DISTINCT upload_id, run_id, table_name, label FROM dataset_uploads)
SELECT u.upload_id, u.run_id, u.table_name, u.label, 'agent_' || u.run_id || '_' || u.table_name AS expected_label,
       r.namespace, 'agent_' || u.run_id AS expected_namespace
FROM u LEFT JOIN runs r ON u.run_id = r.run_id
WHERE r.namespace IS DISTINCT FROM 'agent_' || u.run_id OR u.label IS DISTINCT FROM 'agent_' || u.run_id || '_' || u.table_name
