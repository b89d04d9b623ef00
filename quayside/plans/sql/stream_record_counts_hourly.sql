-- delivered rows and distinct records per resource and hour
SELECT resource, date_trunc('hour', emitted_at) AS window_start, count(*)::BIGINT AS rows,
       count(DISTINCT record_id)::BIGINT AS records
FROM resource_records GROUP BY resource, window_start
