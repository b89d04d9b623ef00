-- purchases and units per unified city spelling of the buyer
WITH keys AS (
    SELECT DISTINCT id, lower(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g'))) AS city_key FROM customers WHERE city IS NOT NULL
), per_customer AS (
    SELECT customer_id, count(*) AS n, sum(quantity) AS u FROM purchases GROUP BY customer_id
)
SELECT k.city_key, sum(n)::BIGINT AS purchases, sum(u)::BIGINT AS units
FROM per_customer p LEFT JOIN keys k ON p.customer_id = k.id
GROUP BY k.city_key
