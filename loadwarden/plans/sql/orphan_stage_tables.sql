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
)
SELECT database_id, object_id, d.name AS DbName, o.name AS TableName,
       EXISTS (FROM objects p
               WHERE p.type = 'P' AND p.database_id = o.database_id AND p.schema_id = o.schema_id
                 AND p.address[3] = 'fullload_' || o.address[3]) AS has_loader
FROM objects o JOIN cat_databases d USING (database_id)
WHERE type = 'U' AND address[2] = 'stage'
  AND NOT EXISTS (FROM mirrors WHERE target[1] = address[1] AND lower(rtrim(stage, ' ')) = address[3])
