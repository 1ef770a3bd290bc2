WITH RECURSIVE edges AS (
  SELECT DISTINCT
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests
),
paths(origin, node, hops) USING KEY (origin, node) AS (
  SELECT source, target, 1 FROM edges WHERE source NOT IN (SELECT target FROM edges)
  UNION ALL
  SELECT DISTINCT p.origin, target, p.hops + 1
  FROM paths p JOIN edges ON source = p.node
  WHERE NOT EXISTS (FROM recurring.paths seen WHERE seen.origin = p.origin AND seen.node = target)
)
SELECT node[1] AS database_name, node[2] AS schema_name, node[3] AS object_name,
       origin[1] AS origin_database, origin[2] AS origin_schema, origin[3] AS origin_object, hops
FROM paths
