SELECT event_message_id, execution_id AS exec_id, package_name, message_time, message
FROM executions JOIN event_messages ON operation_id = execution_id
WHERE status = 4 AND event_name = 'OnError'
