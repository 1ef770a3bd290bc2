WITH RECURSIVE edges AS (
  SELECT DISTINCT
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests
),
nodes(node) AS (SELECT source FROM edges UNION SELECT target FROM edges),
reach(origin, node) AS (
  SELECT source, target FROM edges UNION SELECT origin, target FROM reach JOIN edges ON source = node
),
stuck AS (SELECT node FROM reach WHERE origin IN (SELECT origin FROM reach WHERE origin = node)),
paths(node, hops) AS (
  SELECT node, 0 FROM nodes WHERE node NOT IN (FROM stuck)
  UNION
  SELECT target, hops + 1 FROM paths JOIN edges ON source = node WHERE target NOT IN (FROM stuck)
)
SELECT node[1] AS database_name, node[2] AS schema_name, node[3] AS object_name,
       max(hops) AS wave, max(hops) IS NULL AS blocked
FROM nodes LEFT JOIN paths USING (node)
GROUP BY node
