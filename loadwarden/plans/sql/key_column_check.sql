WITH objects AS (
  SELECT o.*, [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
),
known AS (
  SELECT address, lower(rtrim(c.name, ' ')) AS item, is_nullable, max_length
  FROM objects JOIN cat_columns c USING (database_id, object_id)
  WHERE type IN ('U', 'V')
),
loads AS (
  SELECT DISTINCT request_id,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS address,
         coalesce(string_split(nullif(regexp_replace(trim(key_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS keys,
         coalesce(string_split(nullif(regexp_replace(trim(target_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS targets
  FROM load_requests
  WHERE kind = 'load'
),
items AS (SELECT *, unnest(keys) AS item FROM loads)
SELECT request_id, item AS column_name, 'unknown' AS problem FROM items ANTI JOIN known USING (address, item)
UNION SELECT request_id, item, 'repeated' FROM items GROUP BY ALL HAVING count(*) > 1
UNION SELECT request_id, item, 'nullable' FROM items JOIN known USING (address, item) WHERE is_nullable
UNION SELECT request_id, item, 'unlimited' FROM items JOIN known USING (address, item) WHERE max_length = -1
UNION SELECT request_id, item, 'not_loaded' FROM items WHERE NOT list_contains(targets, item)
