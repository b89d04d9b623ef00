-- purchases and units per valid ISO purchase day
SELECT day, count(*)::BIGINT AS purchases, sum(quantity)::BIGINT AS units
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM purchases)
WHERE day IS NOT NULL
GROUP BY day
