WITH erring AS (SELECT operation_id FROM event_messages WHERE event_name = 'OnError'),
findings(id, finding) AS (
  SELECT execution_id, 'unknown_status' FROM executions WHERE status IS NULL OR status NOT BETWEEN 1 AND 9
  UNION SELECT execution_id, 'finished_without_end' FROM executions WHERE status IN (3, 4, 6, 7, 9) AND end_time IS NULL
  UNION SELECT execution_id, 'ends_before_start' FROM executions WHERE end_time < start_time
  UNION SELECT execution_id, 'failed_without_error' FROM executions
    WHERE status = 4 AND execution_id NOT IN (FROM erring)
  UNION SELECT execution_id, 'succeeded_with_error' FROM executions WHERE status = 7 AND execution_id IN (FROM erring)
  UNION SELECT execution_id, 'started_without_messages' FROM executions
        WHERE start_time IS NOT NULL AND execution_id NOT IN (SELECT operation_id FROM event_messages)
  UNION SELECT operation_id, 'not_a_run' FROM event_messages
        WHERE operation_id NOT IN (SELECT execution_id FROM executions)
)
SELECT id AS operation_id, finding, (SELECT count(*) FROM event_messages m WHERE m.operation_id = id) AS messages
FROM findings
