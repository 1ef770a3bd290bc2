WITH objects AS (
  SELECT o.*, [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
),
loads AS (
  SELECT DISTINCT *,
       CASE WHEN key_prefix = '' OR suffix(key_prefix, '_') THEN key_prefix ELSE coalesce(key_prefix, 'PK') || '_' END
         || target_schema || '_' || target_object
         || CASE WHEN key_suffix = '' OR prefix(key_suffix, '_') THEN key_suffix
           ELSE coalesce('_' || key_suffix, '') END
         AS key_name
  FROM load_requests
  WHERE kind = 'load'
),
wanted AS (
  SELECT *, unnest(['U', 'P', 'PK']) AS object_type,
         unnest([target_object, 'FullLoad_' || target_object, key_name]) AS object_name
  FROM loads
)
SELECT request_id, object_type, object_name
FROM wanted ANTI JOIN objects ON type = object_type
 AND address = [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')), lower(rtrim(object_name, ' '))]
