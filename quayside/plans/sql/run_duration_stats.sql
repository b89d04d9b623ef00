-- per runtime: outcomes and nearest-rank median and 95th percentile duration
WITH d AS (
    SELECT runtime, (date_diff('microsecond', started_at, ended_at) / 1000000.0)::DOUBLE AS s FROM runs WHERE ended_at IS NOT NULL),
ranked AS (
    SELECT runtime, s, row_number() OVER (PARTITION BY runtime ORDER BY s) AS rn, count(*) OVER (PARTITION BY runtime) AS n FROM d),
pct AS (
    SELECT runtime,
           max(CASE WHEN rn = greatest(1, (50 * n + 99) // 100) THEN s END) AS p50_s,
           max(CASE WHEN rn = greatest(1, (95 * n + 99) // 100) THEN s END) AS p95_s
    FROM ranked GROUP BY runtime),
counts AS (
    SELECT runtime, count(*)::BIGINT AS runs, count(*) FILTER (WHERE exit_code = 0)::BIGINT AS ok,
           count(*) FILTER (WHERE exit_code <> 0)::BIGINT AS failed, count(*) FILTER (WHERE exit_code IS NULL)::BIGINT AS stopped
    FROM runs GROUP BY runtime)
SELECT runtime, runs, ok, failed, stopped, p50_s, p95_s FROM counts LEFT JOIN pct USING (runtime)
