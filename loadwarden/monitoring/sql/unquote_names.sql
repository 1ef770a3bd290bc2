-- Each step takes one closed part off the front. A closing bracket is one that no further bracket follows.
WITH RECURSIVE reading(event_message_id, parts, rest) AS (
  SELECT event_message_id, []::VARCHAR[], '.' || message[strpos(message, '['):]
  FROM event_messages
  WHERE contains(message, '[')
  UNION ALL
  SELECT event_message_id, list_append(parts, replace(part[3:-2], ']]', ']')), rest[length(part) + 1:]
  FROM (SELECT *, regexp_extract(rest, '^(\.\[(?:[^\]]|\]\])*\])(?:[^\]]|$)', 1) AS part FROM reading)
  WHERE part <> ''
)
SELECT event_message_id, len(parts)::INT AS part_count, parts[-4] AS server_name, parts[-3] AS database_name,
       parts[-2] AS schema_name, parts[-1] AS object_name
FROM reading
WHERE len(parts) > 0
QUALIFY len(parts) = max(len(parts)) OVER (PARTITION BY event_message_id)
