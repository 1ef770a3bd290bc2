WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
),
report AS (
  SELECT execution_id AS exec_id, project_name, package_name, status,
       CASE WHEN status IS DISTINCT FROM 7
            THEN coalesce(max(execution_id) FILTER (status = 7) OVER (PARTITION BY package), 0) END AS ls_exec_id
  FROM runs
  QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package)
)
SELECT * FROM report WHERE exec_id IN (SELECT operation_id FROM event_messages WHERE event_name = 'OnError')
