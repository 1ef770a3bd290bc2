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
keys AS (
  SELECT * FROM cat_index_columns k
  WHERE index_id = (SELECT min(i.index_id) FROM cat_indexes i
                    WHERE i.is_primary_key AND i.database_id = k.database_id AND i.object_id = k.object_id)
),
sources AS (
  SELECT * FROM objects WHERE type IN ('U', 'V')
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY database_id, object_id) = 1
),
found AS (SELECT * FROM mirrors JOIN sources ON address = source),
business AS (
  SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY column_id))::INT AS column_no,
         c.name AS column_name, t.name AS type_name, key_ordinal,
         key_ordinal IS NOT NULL OR (force_nullability IS FALSE AND NOT is_nullable) AS required
  FROM found
  JOIN cat_columns c USING (database_id, object_id)
  JOIN cat_types t USING (database_id, user_type_id)
  LEFT JOIN keys USING (database_id, object_id, column_id)
  WHERE lower(rtrim(c.name, ' ')) NOT IN ('createetldate', 'createetlkey')
),
widths AS (SELECT request_id, count(column_no)::INT AS width
  FROM found LEFT JOIN business USING (request_id) GROUP BY 1)
SELECT * FROM business
UNION ALL SELECT request_id, width + 1, 'CreateETLDate', 'datetime2', NULL, false FROM widths
UNION ALL SELECT request_id, width + 2, 'CreateETLKey', 'bigint', NULL, false FROM widths
