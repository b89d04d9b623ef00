-- calendar day of each change as ISO text
SELECT change_id, strftime(changed_at, '%Y-%m-%d') AS day FROM customer_updates
