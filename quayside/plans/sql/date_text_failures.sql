-- purchases whose date text is not a strict ISO day, with the reason
SELECT id, date,
       CASE WHEN date IS NULL THEN 'null'
            WHEN date = '' THEN 'empty'
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_day'
            ELSE 'bad_format' END AS reason
FROM purchases
WHERE date IS NULL
   OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d') IS NULL
