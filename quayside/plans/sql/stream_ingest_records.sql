-- distinct purchase records with a valid payload, typed
SELECT DISTINCT record_id, emitted_at,
       CASE WHEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.id')::BIGINT END AS id,
       CASE WHEN json_type(payload, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.customer_id')::BIGINT END AS customer_id,
       CASE WHEN json_type(payload, '$.inventory_id') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.inventory_id')::BIGINT END AS inventory_id,
       CASE WHEN json_type(payload, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (payload ->> '$.quantity')::DOUBLE END AS quantity,
       CASE WHEN json_type(payload, '$.date') IN ('VARCHAR') THEN (payload ->> '$.date')::VARCHAR END AS date
FROM resource_records WHERE resource = 'purchases' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
