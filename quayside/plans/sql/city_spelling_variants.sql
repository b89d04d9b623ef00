-- raw city spellings grouped by normal form
SELECT lower(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g'))) AS city_key, list_sort(list(DISTINCT city)) AS spellings, count(*)::BIGINT AS rows
FROM customers WHERE city IS NOT NULL
GROUP BY city_key
