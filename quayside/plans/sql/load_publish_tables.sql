-- rows and columns of the two published tables
SELECT 'purchases' AS table_name, count(*)::BIGINT AS row_count, 5::INTEGER AS column_count, true AS published FROM purchases
UNION ALL SELECT 'customers', count(*)::BIGINT, 3::INTEGER, true FROM customers
