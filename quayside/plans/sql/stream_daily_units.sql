-- records and units per purchase day over distinct valid purchase records
WITH recs AS (
    SELECT DISTINCT record_id,
           CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN payload ->> '$.date' END AS date,
           CASE WHEN json_type(payload, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (payload ->> '$.quantity')::DOUBLE END AS quantity
    FROM resource_records WHERE resource = 'purchases' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
SELECT day, count(*)::BIGINT AS records, coalesce(sum(quantity), 0.0)::DOUBLE AS units
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM recs) WHERE day IS NOT NULL GROUP BY day
