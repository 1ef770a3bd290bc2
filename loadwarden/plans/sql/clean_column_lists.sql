SELECT DISTINCT request_id,
       regexp_replace(trim(source_columns, E'\t\n\r '), ',$', '') AS source_columns,
       regexp_replace(trim(target_columns, E'\t\n\r '), ',$', '') AS target_columns,
       regexp_replace(trim(key_columns, E'\t\n\r '), ',$', '') AS key_columns
FROM load_requests
