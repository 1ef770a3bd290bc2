WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
  WHERE starts_with(lower(package_name), 'masterpackage')
),
latest AS (SELECT * FROM runs QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package)),
success AS (SELECT * FROM runs WHERE status = 7 QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package))
SELECT l.execution_id AS exec_id, l.project_name, l.package_name, l.status,
       CASE WHEN l.status BETWEEN 1 AND 9 THEN
         ['Created', 'Running', 'Cancelled', 'Failed', 'Pending', 'Ended Unexpectedly', 'Succeeded', 'Stopping',
          'Completed'][l.status] END AS status_desc,
       l.start_time, l.end_time,
       date_diff('minute', date_trunc('minute', l.start_time), date_trunc('minute', l.end_time)) AS elapsed_time_min,
       CASE WHEN l.status IS DISTINCT FROM 7 THEN coalesce(s.execution_id, 0) END AS ls_exec_id,
       CASE WHEN l.status IS DISTINCT FROM 7 THEN coalesce(s.start_time, TIMESTAMP '1900-01-01') END AS ls_start_time,
       CASE WHEN l.status IS DISTINCT FROM 7 THEN coalesce(s.end_time, TIMESTAMP '1900-01-01') END AS ls_end_time
FROM latest l LEFT JOIN success s USING (package)
ORDER BY exec_id DESC
