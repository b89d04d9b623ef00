-- each record once
SELECT DISTINCT * FROM resource_records
