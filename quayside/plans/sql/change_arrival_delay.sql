-- per day of change: changes, changes arriving over an hour late, longest delay in seconds
WITH once AS (SELECT DISTINCT change_id, changed_at, received_at FROM customer_updates)
SELECT changed_at::DATE AS day, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE date_diff('microsecond', changed_at, received_at) / 1000000.0 > 3600)::BIGINT AS late,
       max(date_diff('microsecond', changed_at, received_at) / 1000000.0)::DOUBLE AS max_delay_s
FROM once GROUP BY day
