-- ids 1..n, n the purchases row count
SELECT (range + 1)::BIGINT AS id FROM range((SELECT count(*) FROM purchases))
