-- per buyer: rows, units, first and last valid purchase day
SELECT customer_id, count(*)::BIGINT AS purchases, sum(quantity)::BIGINT AS units,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM purchases)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
