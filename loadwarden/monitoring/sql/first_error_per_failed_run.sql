WITH firsts AS (
  SELECT *, count(*) OVER (PARTITION BY operation_id) AS error_count
  FROM event_messages
  WHERE event_name = 'OnError'
  QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY message_time, event_message_id) = 1
)
SELECT execution_id, package_name, coalesce(error_count, 0) AS error_count,
       event_message_id, message_time, message_source_name, message
FROM executions LEFT JOIN firsts ON operation_id = execution_id
WHERE status = 4
