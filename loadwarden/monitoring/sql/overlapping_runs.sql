WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
  WHERE start_time < end_time
)
SELECT a.execution_id, count(*) AS overlap_count, count(*) FILTER (b.start_time < a.start_time) AS running_at_start
FROM runs a JOIN runs b USING (package)
WHERE a.execution_id <> b.execution_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
