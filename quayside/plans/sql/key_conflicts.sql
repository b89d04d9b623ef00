-- ids with two or more distinct rows
SELECT id, count(*)::BIGINT AS variants, sum(n)::BIGINT AS occurrences
FROM (SELECT id, customer_id, inventory_id, quantity, date, count(*) AS n FROM purchases GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
