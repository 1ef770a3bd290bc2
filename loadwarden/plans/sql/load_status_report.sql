WITH links AS (
  SELECT DISTINCT request_id, task_name,
         [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')), lower(rtrim(package_name, ' '))] AS package
  FROM load_tasks
),
logged AS (
  SELECT execution_id, status, event_name, message_time, message_source_name AS task_name,
         [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')), lower(rtrim(package_name, ' '))] AS package
  FROM executions JOIN event_messages ON operation_id = execution_id
),
tried AS (
  SELECT request_id, execution_id,
         CASE WHEN bool_or(event_name = 'OnTaskFailed') THEN 'failed'
              WHEN bool_or(event_name = 'OnPostExecute') THEN 'succeeded' ELSE 'unfinished' END AS went
  FROM links JOIN logged USING (package, task_name)
  GROUP BY 1, 2
)
SELECT request_id, count(execution_id) AS attempts, count(*) FILTER (went = 'failed') AS failures,
       max(execution_id) AS exec_id,
       coalesce(arg_max(went, execution_id), if(is_linked, 'never_run', 'unscheduled')) AS outcome,
       CASE WHEN outcome <> 'succeeded' THEN coalesce(max(execution_id) FILTER (went = 'succeeded'), 0) END AS ls_exec_id
FROM (SELECT DISTINCT request_id, request_id IN (SELECT request_id FROM links) AS is_linked FROM load_requests)
LEFT JOIN tried USING (request_id)
GROUP BY request_id, is_linked
