WITH mirrors AS (
  SELECT DISTINCT *, left(source_schema || '_' || source_object, 128) AS stage,
         [lower(rtrim(source_database, ' ')), lower(rtrim(source_schema, ' ')),
          lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests
  WHERE kind = 'mirror'
)
SELECT target[1] AS database_name, lower(rtrim(stage, ' ')) AS stage_name, count(DISTINCT source) AS sources,
       count(DISTINCT request_id) AS requests, min(request_id) AS first_request_id
FROM mirrors
GROUP BY ALL
HAVING sources >= 2
