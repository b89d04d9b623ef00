-- null or repeated key values of purchases and customers
SELECT 'purchases' AS table_name, id, count(*)::BIGINT AS occurrences,
       CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM purchases GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'customers', id, count(*)::BIGINT, CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END
FROM customers GROUP BY id HAVING id IS NULL OR count(*) > 1
