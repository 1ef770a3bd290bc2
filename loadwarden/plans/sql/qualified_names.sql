SELECT DISTINCT request_id,
       CASE WHEN source_server IS NULL OR source_database IS NOT NULL THEN concat_ws('.',
         '[' || replace(source_server, ']', ']]') || ']', '[' || replace(source_database, ']', ']]') || ']',
         '[' || replace(source_schema, ']', ']]') || ']',
         '[' || replace(source_object, ']', ']]') || ']') END AS source_name,
       concat_ws('.', '[' || replace(target_database, ']', ']]') || ']',
         '[' || replace(target_schema, ']', ']]') || ']',
         '[' || replace(target_object, ']', ']]') || ']') AS target_name,
       source_server IS NOT NULL AND source_database IS NULL AS refused
FROM load_requests
