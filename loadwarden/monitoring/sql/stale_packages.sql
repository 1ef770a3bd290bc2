WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
),
marked AS (SELECT *, max(execution_id) FILTER (status = 7) OVER (PARTITION BY package) AS last_success_id FROM runs),
packages AS (
  SELECT package, last_success_id, max(execution_id) AS exec_id,
         count(*) FILTER (last_success_id IS NULL OR execution_id > last_success_id) AS runs_since
  FROM marked
  GROUP BY ALL
)
SELECT package[1] AS folder_name, package[2] AS project_name, package[3] AS package_name, exec_id, last_success_id,
       end_time AS last_success_end,
       (DATE '2024-01-28' - (end_time::DATE - dayofweek(end_time)::INT)) // 7 AS weeks_stale, runs_since
FROM packages LEFT JOIN executions ON execution_id = last_success_id
WHERE end_time IS NULL OR end_time < TIMESTAMP '2024-01-28'
