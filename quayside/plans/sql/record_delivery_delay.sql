WITH r AS (SELECT DISTINCT record_id, resource, emitted_at FROM resource_records),
d AS (SELECT record_id, min(ingested_at) AS ingested_at, count(DISTINCT delivery_id) AS n FROM record_deliveries GROUP BY record_id),
w AS (SELECT resource, CAST(emitted_at AS DATE) AS day, epoch_us(ingested_at) - epoch_us(emitted_at) AS us, n FROM r JOIN d USING (record_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY resource, day ORDER BY us) AS nth, count(*) OVER (PARTITION BY resource, day) AS total FROM w)
SELECT resource, day, count(*) AS records,
    CAST(min(us) FILTER (WHERE nth * 100 >= total * 50) / 1e6 AS DOUBLE) AS p50_s,
    CAST(min(us) FILTER (WHERE nth * 100 >= total * 95) / 1e6 AS DOUBLE) AS p95_s,
    CAST(max(us) / 1e6 AS DOUBLE) AS max_s,
    avg(CASE WHEN us > 3600000000 THEN 1.0 ELSE 0.0 END) AS late_share,
    avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END) AS redelivered_share
FROM k GROUP BY resource, day
