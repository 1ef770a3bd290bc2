WITH sources AS (
  SELECT [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
  WHERE type IN ('U', 'V')
),
feeds AS (
  SELECT DISTINCT request_id, requested_at, kind, source_server, source_database,
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS node
  FROM load_requests
)
SELECT request_id, node[1] AS database_name, node[2] AS schema_name, node[3] AS object_name,
       first(request_id) OVER same_target AS first_request_id
FROM feeds
WHERE (kind = 'load' AND (source_server IS NULL OR source_database IS NOT NULL))
   OR (kind = 'mirror' AND source_database IS NOT NULL AND source IN (FROM sources))
WINDOW same_target AS (PARTITION BY node ORDER BY requested_at NULLS LAST, request_id)
QUALIFY source <> first(source) OVER same_target
