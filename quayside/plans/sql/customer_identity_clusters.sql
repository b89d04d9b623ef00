-- per id: smallest id of its cluster and the cluster's size; records link by id or by equal
-- normalized name and city (star edges to the group's smallest id, then reachability)
WITH RECURSIVE recs AS (
    SELECT id, name, city FROM customers
    UNION ALL SELECT customer_id, name, city FROM customer_updates WHERE op = 'upsert'),
keyed AS (
    SELECT DISTINCT id,
           lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS n,
           lower(trim(regexp_replace(nfc_normalize(city), '\s+', ' ', 'g'))) AS c
    FROM recs WHERE name IS NOT NULL AND city IS NOT NULL),
star AS (
    SELECT k.id AS a, m.centre AS b
    FROM keyed k JOIN (SELECT n, c, min(id) AS centre FROM keyed GROUP BY n, c) m USING (n, c)
    WHERE k.id <> m.centre),
edges AS (SELECT a, b FROM star UNION SELECT b, a FROM star),
reach(id, lbl) AS (
    SELECT DISTINCT id, id FROM recs
    UNION
    SELECT e.b, r.lbl FROM reach r JOIN edges e ON e.a = r.id),
labels AS (SELECT id, min(lbl) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size FROM labels
