-- records whose payload is not one JSON object
SELECT record_id, resource, batch_id, length(payload)::INTEGER AS chars
FROM resource_records WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false)
