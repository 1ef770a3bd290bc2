WITH keys(source_name, key) AS (
  SELECT 'ledger_lines', [journal_id, line_no] FROM ledger_lines
  UNION ALL SELECT 'load_requests', [request_id] FROM load_requests
  UNION ALL SELECT 'executions', [execution_id] FROM executions
  UNION ALL SELECT 'event_messages', [event_message_id] FROM event_messages
  UNION ALL SELECT 'cat_columns', [database_id, object_id, column_id] FROM cat_columns
),
sources AS (
  SELECT unnest(['ledger_lines', 'load_requests', 'executions', 'event_messages', 'cat_columns']) AS source_name
),
checked AS (
  SELECT source_name, count(key) AS source_rows,
         count(key) = count(DISTINCT key) FILTER (list_count(key) = len(key)) AS sound
  FROM sources LEFT JOIN keys USING (source_name)
  GROUP BY ALL
)
SELECT source_name, 'dbo_' || source_name AS stage_name, source_rows, if(sound, 'loaded', 'failed') AS outcome,
       if(sound, source_rows, 0) AS stage_rows, if(sound, source_rows, 0) AS target_rows
FROM checked
