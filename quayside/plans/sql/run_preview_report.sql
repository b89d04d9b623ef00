-- printed preview: header line and first ten rendered rows by id, then line
SELECT 'customers' AS table_name, 0 AS line_no, concat_ws(chr(9), 'id', 'name', 'city') AS line
UNION ALL
SELECT 'customers', line_no::INTEGER, line FROM (
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, line) AS line_no, line FROM (
        SELECT id, concat_ws(chr(9), coalesce(id::VARCHAR, ''), coalesce(name, ''), coalesce(city, '')) AS line FROM customers))
WHERE line_no <= 10
UNION ALL
SELECT 'purchases', 0, concat_ws(chr(9), 'id', 'customer_id', 'inventory_id', 'quantity', 'date')
UNION ALL
SELECT 'purchases', line_no::INTEGER, line FROM (
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, line) AS line_no, line FROM (
        SELECT id, concat_ws(chr(9), coalesce(id::VARCHAR, ''), coalesce(customer_id::VARCHAR, ''),
                             coalesce(inventory_id::VARCHAR, ''), coalesce(quantity::VARCHAR, ''), coalesce(date, '')) AS line
        FROM purchases))
WHERE line_no <= 10
