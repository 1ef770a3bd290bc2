WITH edges AS (
  SELECT DISTINCT
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests
),
reports AS (
  SELECT message_time, regexp_extract(trim(message, E'\t\n\r '), '^Wrote [0-9]{1,18} rows to ([^\r\n]+)\.$', 1) AS name,
         regexp_extract_all(name, '\[((?:[^\]]|\]\])*)\]', 1)
           .list_transform(lambda part: lower(rtrim(replace(part, ']]', ']'), ' '))) AS parts
  FROM event_messages
  WHERE event_name = 'OnInformation' AND regexp_full_match('.' || name, '(\.\[([^\]]|\]\])*\])+')
),
sole AS (SELECT target[2:] AS parts, min(target) AS address FROM edges GROUP BY 1 HAVING count(DISTINCT target) = 1),
loads AS (
  SELECT coalesce(address, parts[-3:]) AS node, max(message_time) AS loaded_at
  FROM reports LEFT JOIN sole USING (parts)
  GROUP BY 1
)
SELECT target[1] AS database_name, target[2] AS schema_name, target[3] AS object_name, t.loaded_at,
       count(*) AS newer_sources, max(s.loaded_at) AS newest_source_load
FROM edges
JOIN loads s ON s.node = source
LEFT JOIN loads t ON t.node = target
WHERE t.loaded_at IS NULL OR t.loaded_at < s.loaded_at
GROUP BY ALL
