WITH marks AS (
  SELECT operation_id, message_source_name AS task_name,
         CASE WHEN event_name = 'OnPreExecute' AND lead(event_name) OVER task = 'OnPostExecute'
              THEN epoch_us(lead(message_time) OVER task) - epoch_us(message_time) END AS micros
  FROM event_messages
  WHERE event_name IN ('OnPreExecute', 'OnPostExecute') AND message_source_name IS NOT NULL
  WINDOW task AS (PARTITION BY operation_id, message_source_name ORDER BY message_time, event_message_id)
)
SELECT operation_id, task_name, count(micros) AS pairs, count(*) - 2 * count(micros) AS unpaired,
       coalesce(sum(micros), 0)::BIGINT AS total_us, max(micros) AS longest_us
FROM marks
GROUP BY ALL
