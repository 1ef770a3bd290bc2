WITH RECURSIVE objects AS (
  SELECT o.*, [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
),
requests AS (
  SELECT DISTINCT request_id, kind,
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target,
         coalesce(string_split(nullif(regexp_replace(trim(source_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS sources,
         coalesce(string_split(nullif(regexp_replace(trim(target_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS targets
  FROM load_requests
),
pairs AS (
  SELECT *, generate_subscripts(sources, 1)::INT AS item_no, unnest(sources) AS source_item,
         unnest(targets) AS target_item
  FROM requests
  WHERE kind = 'load'
),
held(holder, item) AS (
  (SELECT address, lower(rtrim(c.name, ' '))
   FROM objects JOIN cat_columns c USING (database_id, object_id) WHERE type IN ('U', 'V')
   UNION
   SELECT target, target_item FROM pairs WHERE source_item <> '' AND target_item <> '')
  UNION
  SELECT target, item FROM held JOIN requests ON source = holder WHERE kind = 'mirror'
),
edges(source, target) AS (
  SELECT source || [source_item], target || [target_item] FROM pairs WHERE source_item <> '' AND target_item <> ''
  UNION ALL
  SELECT source || [item], target || [item]
  FROM requests JOIN held ON source = holder
  WHERE kind = 'mirror' AND item NOT IN ('createetldate', 'createetlkey')
),
paths(origin, node, hops) USING KEY (origin, node) AS (
  SELECT DISTINCT source, target, 1 FROM edges WHERE source NOT IN (SELECT target FROM edges)
  UNION ALL
  SELECT DISTINCT p.origin, target, p.hops + 1
  FROM paths p JOIN edges ON source = p.node
  WHERE NOT EXISTS (FROM recurring.paths seen WHERE seen.origin = p.origin AND seen.node = target)
)
SELECT node[1] AS database_name, node[2] AS schema_name, node[3] AS object_name, node[4] AS column_name,
       origin[1] AS origin_database, origin[2] AS origin_schema, origin[3] AS origin_object,
       origin[4] AS origin_column, hops
FROM paths
