WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
)
SELECT r.execution_id,
       CASE WHEN r.status BETWEEN 1 AND 9 THEN
         ['Created', 'Running', 'Cancelled', 'Failed', 'Pending', 'Ended Unexpectedly', 'Succeeded', 'Stopping',
          'Completed'][r.status] END AS status_desc,
       date_diff('minute', date_trunc('minute', r.start_time), date_trunc('minute', r.end_time)) AS elapsed_time_min,
       (DATE '2024-01-28' - (r.end_time::DATE - dayofweek(r.end_time)::INT)) // 7 AS weeks_ago,
       s.execution_id AS prior_success_id, s.end_time AS prior_success_end
FROM runs r
ASOF LEFT JOIN (SELECT * FROM runs WHERE status = 7) s ON r.package = s.package AND r.execution_id > s.execution_id
