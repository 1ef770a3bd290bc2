WITH objects AS (
  SELECT o.*, [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
),
known AS (
  SELECT address, list(lower(rtrim(c.name, ' '))) AS names,
         list(lower(rtrim(c.name, ' '))) FILTER (NOT is_nullable) AS required
  FROM objects JOIN cat_columns c USING (database_id, object_id)
  WHERE type IN ('U', 'V')
  GROUP BY ALL
),
loads AS (
  SELECT DISTINCT request_id,
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target,
         coalesce(string_split(nullif(regexp_replace(trim(source_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS sources,
         coalesce(string_split(nullif(regexp_replace(trim(target_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS targets
  FROM load_requests
  WHERE kind = 'load'
),
counts AS (
  SELECT request_id, len(sources) AS source_items, len(targets) AS target_items,
         len(list_filter(sources, lambda item: NOT list_contains(coalesce(s.names, []), item))) AS unknown_source,
         len(list_filter(targets, lambda item: NOT list_contains(coalesce(t.names, []), item))) AS unknown_target,
         len(targets) - len(list_distinct(targets)) AS repeated_target,
         len(list_filter(coalesce(t.required, []), lambda item: NOT list_contains(targets, item))) AS unlisted_required
  FROM loads LEFT JOIN known s ON s.address = source LEFT JOIN known t ON t.address = target
)
SELECT *, source_items = target_items AND source_items > 0
          AND unknown_source + unknown_target + repeated_target + unlisted_required = 0 AS loadable
FROM counts
