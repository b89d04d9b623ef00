SELECT DISTINCT record_id, resource, emitted_at
FROM resource_records r
WHERE NOT EXISTS (
    SELECT 1 FROM record_deliveries d
    WHERE d.record_id = r.record_id AND d.ingested_at <= r.emitted_at + INTERVAL 1 HOUR)
