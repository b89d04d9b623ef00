-- purchase records emitted more than a day after their purchase day
WITH recs AS (
    SELECT DISTINCT record_id, emitted_at,
           CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN payload ->> '$.date' END AS date
    FROM resource_records WHERE resource = 'purchases' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
dated AS (SELECT record_id, emitted_at, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM recs)
SELECT record_id, day, emitted_at, (emitted_at::DATE - day)::INTEGER AS days_late
FROM dated WHERE day IS NOT NULL AND emitted_at::DATE - day > 1
