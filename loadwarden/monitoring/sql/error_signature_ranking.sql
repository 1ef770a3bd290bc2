WITH lines AS (
  SELECT *, regexp_split_to_array(trim(message, E'\t\n\r '), '[\r\n]')[1] AS line
  FROM event_messages
  WHERE event_name = 'OnError' AND message IS NOT NULL
),
signatures AS (
  SELECT line.regexp_replace('\[.*\]', '?').regexp_replace('''.*''', '?').regexp_replace('[0-9]+', '#', 'g')
           AS signature,
         count(*) AS messages, count(DISTINCT operation_id) AS operations, min(message_time) AS first_time
  FROM lines
  GROUP BY 1
)
SELECT *, first_time >= TIMESTAMP '2024-01-28' AS is_new, rank() OVER (ORDER BY operations DESC) AS signature_rank
FROM signatures
