-- purchase records flattened with nested meta fields
SELECT record_id,
       CASE WHEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.id')::BIGINT END AS id,
       CASE WHEN json_type(payload, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN (payload ->> '$.customer_id')::BIGINT END AS customer_id,
       CASE WHEN json_type(payload, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (payload ->> '$.quantity')::DOUBLE END AS quantity,
       CASE WHEN json_type(payload, '$.date') IN ('VARCHAR') THEN (payload ->> '$.date')::VARCHAR END AS date,
       CASE WHEN json_type(payload, '$.coupon') IN ('VARCHAR') THEN (payload ->> '$.coupon')::VARCHAR END AS coupon,
       CASE WHEN json_type(payload, '$.meta') = 'OBJECT' THEN CASE WHEN json_type(payload, '$.meta.channel') IN ('VARCHAR') THEN (payload ->> '$.meta.channel')::VARCHAR END END AS channel,
       CASE WHEN json_type(payload, '$.meta') = 'OBJECT' AND json_type(payload, '$.meta.tags') = 'ARRAY'
            THEN json_array_length(payload, '$.meta.tags')::INTEGER END AS tags,
       length(CASE WHEN json_type(payload, '$.note') IN ('VARCHAR') THEN (payload ->> '$.note')::VARCHAR END)::INTEGER AS note_chars
FROM resource_records WHERE resource = 'purchases' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
