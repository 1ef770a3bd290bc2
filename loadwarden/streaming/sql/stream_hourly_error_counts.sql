SELECT date_trunc('hour', message_time) AS hour_start, lower(rtrim(project_name, ' ')) AS project_name,
       count(*) FILTER (event_name = 'OnError') AS errors, count(*) FILTER (event_name = 'OnWarning') AS warnings
FROM event_messages LEFT JOIN executions ON operation_id = execution_id
WHERE event_name IN ('OnError', 'OnWarning')
GROUP BY 1, 2
