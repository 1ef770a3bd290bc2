WITH parsed AS (
  SELECT *, regexp_extract(trim(message, E'\t\n\r '), '^Wrote ([0-9]{1,18}) rows to ([^\r\n]+)\.$', ['n', 'name'])
              AS report
  FROM event_messages
  WHERE event_name = 'OnInformation'
),
reports AS (
  SELECT *, lower(report.name) AS table_name, TRY_CAST(report.n AS BIGINT) AS rows_written
  FROM parsed
  WHERE report.n <> ''
)
SELECT event_message_id, operation_id, table_name, rows_written,
       lag(rows_written) OVER (PARTITION BY table_name ORDER BY message_time, event_message_id) AS previous_rows
FROM reports
QUALIFY 2 * rows_written < previous_rows
