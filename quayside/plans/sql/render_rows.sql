-- each customer row as tab-separated text, null as empty
SELECT id, concat_ws(chr(9), coalesce(id::VARCHAR, ''), coalesce(name, ''), coalesce(city, '')) AS line FROM customers
