WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
)
SELECT package[1] AS folder_name, package[2] AS project_name, package[3] AS package_name,
       execution_id AS exec_id, status, end_time,
       coalesce(max(execution_id) FILTER (status = 7) OVER (PARTITION BY package), 0) AS last_success_id,
       count(*) OVER (PARTITION BY package) AS runs
FROM runs
QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package)
