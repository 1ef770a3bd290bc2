WITH sources AS (
  SELECT database_id, object_id,
         [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
  WHERE type IN ('U', 'V')
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY database_id, object_id) = 1
),
mirrors AS (
  SELECT DISTINCT request_id, requested_at, lower(rtrim(target_database, ' ')) AS database_name,
         lower(rtrim(source_server, ' ')) AS server,
         lower(rtrim(left(source_schema || '_' || source_object, 128), ' ')) AS stage,
         [lower(rtrim(source_database, ' ')), lower(rtrim(source_schema, ' ')),
          lower(rtrim(source_object, ' '))] AS address
  FROM load_requests
  WHERE kind = 'mirror'
),
created AS (
  SELECT *, if(is_stage, ['stage', stage], address[2:]) AS own,
         if(is_stage, [server] || address, [NULL, NULL, 'stage', stage]) AS origin
  FROM mirrors JOIN sources USING (address), (VALUES (false), (true)) kinds(is_stage)
  QUALIFY row_number() OVER (PARTITION BY database_name, own ORDER BY requested_at NULLS LAST, request_id, is_stage) = 1
),
keys AS (
  SELECT * FROM cat_index_columns k
  WHERE index_id = (SELECT min(i.index_id) FROM cat_indexes i
                    WHERE i.is_primary_key AND i.database_id = k.database_id AND i.object_id = k.object_id)
),
copied AS (
  SELECT database_id, object_id, column_id, lower(rtrim(c.name, ' ')) AS item, key_ordinal
  FROM cat_columns c JOIN cat_types USING (database_id, user_type_id)
  LEFT JOIN keys USING (database_id, object_id, column_id)
  WHERE item NOT IN ('createetldate', 'createetlkey')
  QUALIFY row_number() OVER (PARTITION BY database_id, object_id, item ORDER BY column_id) = 1
),
lists AS (
  SELECT database_id, object_id, string_agg(item || ',', '' ORDER BY column_id) AS business,
         string_agg(item, ',' ORDER BY key_ordinal, column_id) FILTER (key_ordinal IS NOT NULL) AS key
  FROM copied GROUP BY 1, 2
)
SELECT database_name, own[1] AS schema_name, own[2] AS table_name, request_id,
       concat(business, 'createetldate,createetlkey') AS column_names, coalesce(key, '') AS key_columns,
       origin[1] AS from_server, origin[2] AS from_database, origin[3] AS from_schema, origin[4] AS from_object
FROM created LEFT JOIN lists USING (database_id, object_id)
