-- header and first ten rows by id of customers then purchases
SELECT 'customers' AS table_name, 0 AS row_no, ['id', 'name', 'city'] AS cells
UNION ALL
SELECT 'customers', row_no::INTEGER, cells FROM (
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, city NULLS FIRST) AS row_no,
           [id::VARCHAR, name, city] AS cells
    FROM customers) WHERE row_no <= 10
UNION ALL
SELECT 'purchases', 0, ['id', 'customer_id', 'inventory_id', 'quantity', 'date']
UNION ALL
SELECT 'purchases', row_no::INTEGER, cells FROM (
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, customer_id NULLS FIRST, inventory_id NULLS FIRST,
                                       quantity NULLS FIRST, date NULLS FIRST) AS row_no,
           [id::VARCHAR, customer_id::VARCHAR, inventory_id::VARCHAR, quantity::VARCHAR, date] AS cells
    FROM purchases) WHERE row_no <= 10
