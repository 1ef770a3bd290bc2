WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
  WHERE starts_with(lower(package_name), 'masterpackage')
),
latest AS (SELECT * FROM runs QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package)),
recent AS (SELECT * FROM latest WHERE end_time >= TIMESTAMP '2024-01-28')
SELECT execution_id AS exec_id, package_name, message_time, message
FROM recent JOIN event_messages ON operation_id = execution_id
WHERE event_name = 'OnError' AND EXISTS (SELECT 1 FROM recent WHERE status = 4)
ORDER BY exec_id DESC, event_message_id
