-- purchases whose non-null customer id names no customer
SELECT id, customer_id FROM purchases p
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = p.customer_id)
