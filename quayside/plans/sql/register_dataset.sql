-- the customers table, whole
SELECT * FROM customers
