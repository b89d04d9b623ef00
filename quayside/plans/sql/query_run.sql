-- rows and units per inventory item
SELECT inventory_id, count(*)::BIGINT AS purchases, sum(quantity)::BIGINT AS units FROM purchases GROUP BY inventory_id
