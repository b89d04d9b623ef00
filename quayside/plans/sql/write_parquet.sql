-- the record log, whole
SELECT * FROM resource_records
