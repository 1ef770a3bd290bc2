SELECT event_message_id, trim(message, E'\t\n\r ') AS trimmed FROM event_messages
