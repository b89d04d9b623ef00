-- rows of each resource of the source
SELECT 'purchases' AS table_name, count(*)::BIGINT AS row_count FROM purchases
UNION ALL SELECT 'customers', count(*)::BIGINT FROM customers
UNION ALL SELECT 'customer_updates', count(*)::BIGINT FROM customer_updates
