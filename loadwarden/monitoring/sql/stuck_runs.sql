WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
),
marked AS (
  SELECT execution_id, status, execution_id < max(execution_id) OVER (PARTITION BY package) AS superseded,
         greatest(start_time, (SELECT max(message_time) FROM event_messages WHERE operation_id = execution_id))
           AS last_activity
  FROM runs
)
SELECT execution_id, status, last_activity,
       date_diff('minute', date_trunc('minute', last_activity), TIMESTAMP '2024-01-31 12:00:00') AS silent_minutes,
       superseded
FROM marked
WHERE status IN (1, 2, 5, 8) AND (last_activity IS NULL OR last_activity < TIMESTAMP '2024-01-31 11:00:00')
