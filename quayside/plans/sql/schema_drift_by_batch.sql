-- per resource and field: batches with the field, all batches, JSON kinds seen
WITH good AS (SELECT resource, batch_id, payload FROM resource_records WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
fields AS (SELECT resource, batch_id, payload, unnest(json_keys(payload)) AS field FROM good),
kinds AS (SELECT resource, batch_id, field, CASE json_type(payload, '$."' || field || '"')
            WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind FROM fields),
totals AS (SELECT resource, count(DISTINCT batch_id)::BIGINT AS total_batches FROM good GROUP BY resource)
SELECT k.resource, field, count(DISTINCT batch_id)::BIGINT AS batches, total_batches, list_sort(list(DISTINCT kind)) AS kinds
FROM kinds k JOIN totals t ON k.resource = t.resource
GROUP BY k.resource, field, total_batches
