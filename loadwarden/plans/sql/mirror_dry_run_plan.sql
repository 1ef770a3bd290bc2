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
steps AS (
  SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_no, unnest(['U', 'PK', 'U', 'PK', 'P', 'P']) AS object_type,
         unnest([source_schema, source_schema, 'Stage', 'Stage', source_schema, 'Stage']) AS schema_name,
         unnest([source_object, 'PK_' || source_schema || '_' || source_object, stage, 'PK_Stage_' || stage,
                 'FullLoad_' || source_object, 'FullLoad_' || stage]) AS object_name
  FROM mirrors
)
SELECT request_id, step_no, schema_name, object_name, object_type,
       CASE WHEN NOT EXISTS (FROM objects WHERE address = source AND type IN ('U', 'V')) THEN 'no_source'
            WHEN EXISTS (FROM objects WHERE type = object_type AND address =
                 [lower(rtrim(target_database, ' ')), lower(rtrim(schema_name, ' ')), lower(rtrim(object_name, ' '))])
              THEN 'exists'
            WHEN step_no IN (2, 4) AND NOT EXISTS (
                 FROM objects JOIN cat_indexes USING (database_id, object_id)
                 WHERE address = source AND type IN ('U', 'V') AND is_primary_key) THEN 'no_key'
            ELSE 'create' END AS planned_action
FROM steps
