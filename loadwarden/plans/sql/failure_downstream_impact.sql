WITH RECURSIVE edges AS (
  SELECT DISTINCT
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests
),
named AS (
  SELECT lower(regexp_extract(message, '(?s)\[.*\]'))
  FROM event_messages
  WHERE event_name = 'OnError' AND message_time >= TIMESTAMP '2024-01-28'
),
paths(node, hops) USING KEY (node) AS (
  SELECT DISTINCT target, 0
  FROM edges
  WHERE array_to_string(list_transform(target, lambda part: '[' || replace(part, ']', ']]') || ']'), '.')
        IN (FROM named)
  UNION ALL
  SELECT DISTINCT target, p.hops + 1
  FROM paths p JOIN edges ON source = p.node
  WHERE NOT EXISTS (FROM recurring.paths seen WHERE seen.node = target)
)
SELECT node[1] AS database_name, node[2] AS schema_name, node[3] AS object_name, hops FROM paths
