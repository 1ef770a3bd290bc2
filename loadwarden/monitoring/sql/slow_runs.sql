WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
  WHERE status = 7 AND start_time <= end_time
),
timed AS (SELECT execution_id, package, epoch_us(end_time) - epoch_us(start_time) AS micros FROM runs)
SELECT execution_id, micros / 1e6 AS duration_s, median(micros) OVER peers / 1e6 AS median_s,
       count(*) OVER peers AS timed_runs
FROM timed
WINDOW peers AS (PARTITION BY package)
QUALIFY timed_runs >= 5 AND micros > 3 * median(micros) OVER peers
