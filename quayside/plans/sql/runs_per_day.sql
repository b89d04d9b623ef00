-- runs per start day and runtime, by outcome
SELECT started_at::DATE AS day, runtime, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE exit_code = 0)::BIGINT AS ok,
       count(*) FILTER (WHERE exit_code <> 0)::BIGINT AS failed,
       count(*) FILTER (WHERE exit_code IS NULL)::BIGINT AS stopped
FROM runs GROUP BY day, runtime
