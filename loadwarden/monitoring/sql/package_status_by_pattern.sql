WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
  WHERE regexp_full_match(lower(project_name), '(?s)[a-p][^a].*')
    AND regexp_full_match(lower(package_name), '(?s).*_d....[.].*')
)
SELECT execution_id AS exec_id, project_name, package_name, status, start_time, end_time,
       CASE WHEN status IS DISTINCT FROM 7
            THEN coalesce(max(execution_id) FILTER (status = 7) OVER (PARTITION BY package), 0) END AS ls_exec_id
FROM runs
QUALIFY execution_id = max(execution_id) OVER (PARTITION BY package)
