WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
),
episodes AS (
  SELECT min(f.execution_id) AS first_exec_id, max(f.execution_id) AS last_exec_id, count(*) AS failed_runs,
         s.execution_id AS recovery_exec_id
  FROM (SELECT * FROM runs WHERE status = 4) f
  ASOF LEFT JOIN (SELECT * FROM runs WHERE status = 7) s ON f.package = s.package AND f.execution_id < s.execution_id
  GROUP BY f.package, s.execution_id
)
SELECT episodes.*,
       date_diff('minute', date_trunc('minute', f.end_time), date_trunc('minute', s.end_time)) AS minutes_to_recover
FROM episodes
JOIN executions f ON f.execution_id = first_exec_id
LEFT JOIN executions s ON s.execution_id = recovery_exec_id
