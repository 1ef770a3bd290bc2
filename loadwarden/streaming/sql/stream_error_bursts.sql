WITH gaps AS (
  SELECT *, message_time > lag(message_time) OVER in_time + INTERVAL 5 MINUTE AS opens
  FROM event_messages
  WHERE event_name = 'OnError'
  WINDOW in_time AS (PARTITION BY operation_id ORDER BY message_time)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY operation_id ORDER BY message_time) AS burst
  FROM gaps)
SELECT operation_id, min(message_time) AS first_time, max(message_time) AS last_time, count(*) AS errors
FROM numbered
GROUP BY operation_id, burst
HAVING errors >= 3
