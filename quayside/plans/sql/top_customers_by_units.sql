-- the ten buyers with most units, ties by smaller id
SELECT (row_number() OVER (ORDER BY units DESC, customer_id))::INTEGER AS rank, customer_id, units
FROM (SELECT customer_id, sum(quantity)::BIGINT AS units FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY units DESC, customer_id
LIMIT 10
