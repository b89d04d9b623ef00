-- inventory records read with the given schema, malformed payloads flagged
SELECT CASE WHEN ok THEN CASE WHEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.id')::BIGINT END END AS id,
       CASE WHEN ok THEN CASE WHEN json_type(payload, '$.sku') IN ('VARCHAR') THEN (payload ->> '$.sku')::VARCHAR END END AS sku,
       CASE WHEN ok THEN CASE WHEN json_type(payload, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (payload ->> '$.price')::DOUBLE END END AS price,
       CASE WHEN ok THEN CASE WHEN json_type(payload, '$.stock') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.stock')::BIGINT END END AS stock,
       CASE WHEN ok AND json_type(payload, '$.updated') = 'VARCHAR'
            THEN try_strptime(payload ->> '$.updated', ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) END AS updated,
       record_id, NOT ok AS malformed
FROM (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS ok FROM resource_records WHERE resource = 'inventory')
