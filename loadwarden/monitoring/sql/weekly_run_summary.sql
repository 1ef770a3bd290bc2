WITH runs AS (
  SELECT *, date_diff('minute', date_trunc('minute', start_time), date_trunc('minute', end_time)) AS elapsed,
         (SELECT count(*) FROM event_messages WHERE operation_id = execution_id AND event_name = 'OnError') AS errors
  FROM executions
  WHERE end_time IS NOT NULL
)
SELECT lower(rtrim(project_name, ' ')) AS project_name, end_time::DATE - dayofweek(end_time)::INT AS week_start,
       count(*) AS runs, count(*) FILTER (status = 7) AS succeeded, count(*) FILTER (status = 4) AS failed,
       coalesce(sum(elapsed), 0)::BIGINT AS total_minutes, sum(errors)::BIGINT AS error_messages
FROM runs
GROUP BY 1, 2
