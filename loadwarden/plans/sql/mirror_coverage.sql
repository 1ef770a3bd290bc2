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
judged AS (
  SELECT database_id,
         NOT EXISTS (FROM cat_indexes i
                     WHERE is_primary_key AND i.database_id = o.database_id AND i.object_id = o.object_id) AS keyless,
         EXISTS (FROM mirrors WHERE source = o.address) AS requested,
         EXISTS (FROM mirrors JOIN objects t ON t.address = target AND t.type = 'U'
           WHERE source = o.address) AS mirrored
  FROM objects o
  WHERE type = 'U'
)
SELECT database_id, name AS DbName, count(keyless) AS table_count, count(*) FILTER (keyless) AS keyless_count,
       count(*) FILTER (requested) AS requested_count, count(*) FILTER (mirrored) AS mirrored_count
FROM cat_databases LEFT JOIN judged USING (database_id)
WHERE state = 0 AND database_id > 4
GROUP BY ALL
