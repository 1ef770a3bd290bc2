WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
),
latest AS (SELECT * FROM runs QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package)),
recent AS (SELECT * FROM latest WHERE end_time >= TIMESTAMP '2024-01-28')
SELECT event_message_id, execution_id AS exec_id, project_name, package_name, message_time, message
FROM recent JOIN event_messages ON operation_id = execution_id
WHERE event_name = 'OnError' AND package[2] IN (SELECT package[2] FROM recent WHERE status = 4)
