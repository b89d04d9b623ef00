-- one row per order line whose key is not null and whose rows are all equal
WITH lines AS (SELECT DISTINCT * FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)
SELECT * FROM lines QUALIFY count(*) OVER (PARTITION BY l_orderkey, l_linenumber) = 1
