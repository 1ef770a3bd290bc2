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
wanted AS (
  SELECT target_database AS database_name, unnest([source_schema, 'Stage', source_schema, 'Stage']) AS schema_name,
         unnest([source_object, stage, 'FullLoad_' || source_object, 'FullLoad_' || stage]) AS object_name,
         unnest(['U', 'U', 'P', 'P']) AS object_type, request_id
  FROM mirrors SEMI JOIN objects ON address = source AND type IN ('U', 'V')
),
folded AS (
  SELECT *, [lower(rtrim(database_name, ' ')), lower(rtrim(schema_name, ' ')), lower(rtrim(object_name, ' '))] AS place
  FROM wanted
)
SELECT * EXCLUDE (place)
FROM folded ANTI JOIN objects ON address = place AND type = object_type
QUALIFY row_number() OVER (PARTITION BY place, object_type ORDER BY request_id) = 1
