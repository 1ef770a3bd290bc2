WITH objects AS (
  SELECT o.*, [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
),
mirrors AS (
  SELECT DISTINCT *, left(source_schema || '_' || source_object, 128) AS stage,
         [lower(rtrim(source_database, ' ')), lower(rtrim(source_schema, ' ')),
          lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests
  WHERE kind = 'mirror'
),
sources AS (
  SELECT address AS source, [database_id, object_id] AS source_id FROM objects WHERE type IN ('U', 'V')
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY database_id, object_id) = 1
),
targets AS (
  SELECT address AS target, [database_id, object_id] AS target_id FROM objects WHERE type = 'U'
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY database_id, object_id) = 1
),
found AS (SELECT request_id, source_id, target_id FROM mirrors JOIN sources USING (source) JOIN targets USING (target)),
described AS (
  SELECT [database_id, object_id] AS id, lower(rtrim(c.name, ' ')) AS column_name, t.name AS type_name,
         [c.max_length, c.precision, c.scale] AS size
  FROM cat_columns c LEFT JOIN cat_types t USING (database_id, user_type_id)
  WHERE column_name NOT IN ('createetldate', 'createetlkey')
  QUALIFY row_number() OVER (PARTITION BY id, column_name ORDER BY column_id) = 1
)
SELECT request_id, column_name,
       CASE WHEN t.id IS NULL THEN 'missing_in_target' WHEN s.id IS NULL THEN 'missing_in_source'
            ELSE 'type_changed' END AS drift,
       s.type_name AS source_type, t.type_name AS target_type
FROM (FROM found JOIN described ON id = source_id) s
FULL JOIN (FROM found JOIN described ON id = target_id) t USING (request_id, column_name)
WHERE s.type_name IS DISTINCT FROM t.type_name OR s.size IS DISTINCT FROM t.size
