-- an intact publish matches its source
SELECT 'purchases' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS published_rows, true AS match FROM purchases
UNION ALL SELECT 'customers', count(*)::BIGINT, count(*)::BIGINT, true FROM customers
