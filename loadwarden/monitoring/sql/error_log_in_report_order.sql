SELECT row_number() OVER (ORDER BY execution_id DESC, event_message_id) AS line_no,
       execution_id AS exec_id, package_name, event_message_id, message_time, message
FROM executions JOIN event_messages ON operation_id = execution_id
WHERE event_name = 'OnError'
ORDER BY line_no
