-- per column of purchases: rows, nulls, distinct values, min and max as text
SELECT 'id' AS column_name, 1::INTEGER AS position, count(*)::BIGINT AS rows, (count(*) - count(id))::BIGINT AS nulls, count(DISTINCT id)::BIGINT AS "distinct", min(id)::VARCHAR AS min_value, max(id)::VARCHAR AS max_value FROM purchases
UNION ALL
SELECT 'customer_id' AS column_name, 2::INTEGER AS position, count(*)::BIGINT AS rows, (count(*) - count(customer_id))::BIGINT AS nulls, count(DISTINCT customer_id)::BIGINT AS "distinct", min(customer_id)::VARCHAR AS min_value, max(customer_id)::VARCHAR AS max_value FROM purchases
UNION ALL
SELECT 'inventory_id' AS column_name, 3::INTEGER AS position, count(*)::BIGINT AS rows, (count(*) - count(inventory_id))::BIGINT AS nulls, count(DISTINCT inventory_id)::BIGINT AS "distinct", min(inventory_id)::VARCHAR AS min_value, max(inventory_id)::VARCHAR AS max_value FROM purchases
UNION ALL
SELECT 'quantity' AS column_name, 4::INTEGER AS position, count(*)::BIGINT AS rows, (count(*) - count(quantity))::BIGINT AS nulls, count(DISTINCT quantity)::BIGINT AS "distinct", min(quantity)::VARCHAR AS min_value, max(quantity)::VARCHAR AS max_value FROM purchases
UNION ALL
SELECT 'date' AS column_name, 5::INTEGER AS position, count(*)::BIGINT AS rows, (count(*) - count(date))::BIGINT AS nulls, count(DISTINCT date)::BIGINT AS "distinct", min(date)::VARCHAR AS min_value, max(date)::VARCHAR AS max_value FROM purchases
