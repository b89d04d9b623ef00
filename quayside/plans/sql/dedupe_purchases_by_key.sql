-- one whole row per id: the smallest of its rows, comparing the other columns in order, nulls first
SELECT id, customer_id, inventory_id, quantity, date FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY customer_id NULLS FIRST, inventory_id NULLS FIRST,
                                                   quantity NULLS FIRST, date NULLS FIRST) AS rn
    FROM purchases)
WHERE rn = 1
