-- each valid purchase day shifted by id mod 14 days
SELECT id, day, (id % 14)::INTEGER AS k, (day + (id % 14)::INTEGER) AS shifted
FROM (SELECT id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM purchases)
WHERE day IS NOT NULL
