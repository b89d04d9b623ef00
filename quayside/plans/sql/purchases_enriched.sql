-- every purchase with name and city of each customer row of its id
SELECT p.id, p.customer_id, p.inventory_id, p.quantity, p.date, c.name, c.city
FROM purchases p LEFT JOIN customers c ON p.customer_id = c.id
