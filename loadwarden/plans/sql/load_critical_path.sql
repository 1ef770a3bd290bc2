WITH RECURSIVE links AS (
  SELECT DISTINCT request_id, task_name,
         [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')), lower(rtrim(package_name, ' '))] AS package
  FROM load_tasks
),
logged AS (
  SELECT execution_id, status, event_name, message_time, message_source_name AS task_name,
         [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')), lower(rtrim(package_name, ' '))] AS package
  FROM executions JOIN event_messages ON operation_id = execution_id
),
timed AS (
  SELECT package, task_name, epoch_us(max(message_time) FILTER (event_name = 'OnPostExecute'))
         - epoch_us(min(message_time) FILTER (event_name = 'OnPreExecute')) AS micros
  FROM logged WHERE status = 7 GROUP BY package, task_name, execution_id
),
usual AS (
  SELECT package, task_name, list_sort(list(micros))[(count(*) + 1) // 2] AS micros FROM timed WHERE micros >= 0 GROUP BY 1, 2
),
edges AS (
  SELECT request_id, coalesce(max(micros), 0) AS weight,
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target
  FROM load_requests LEFT JOIN links USING (request_id) LEFT JOIN usual USING (package, task_name)
  GROUP BY ALL
),
nodes(node) AS (SELECT source FROM edges UNION SELECT target FROM edges),
reach(origin, node) AS (
  SELECT source, target FROM edges UNION SELECT origin, target FROM reach JOIN edges ON source = node
),
stuck AS (SELECT node FROM reach WHERE origin IN (SELECT origin FROM reach WHERE origin = node)),
totals(node, total) AS (
  SELECT node, 0::BIGINT FROM nodes WHERE node NOT IN (SELECT target FROM edges)
  UNION
  SELECT target, max(total + weight) FROM totals JOIN edges ON source = node WHERE target NOT IN (FROM stuck) GROUP BY 1
),
ready AS (SELECT node, max(total) AS ready_us FROM totals GROUP BY 1),
deciding AS (
  SELECT edges.* FROM edges JOIN ready ON source = node WHERE target NOT IN (FROM stuck)
  QUALIFY row_number() OVER (PARTITION BY target ORDER BY ready_us + weight DESC, request_id) = 1
),
chains(node, chain) AS (
  SELECT node, '' FROM nodes WHERE node NOT IN (SELECT target FROM edges)
  UNION ALL
  SELECT target, ltrim(chain || ',' || request_id, ',') FROM chains JOIN deciding ON source = node
)
SELECT node[1] AS database_name, node[2] AS schema_name, node[3] AS object_name, ready_us, chain
FROM nodes LEFT JOIN ready USING (node) LEFT JOIN chains USING (node)
