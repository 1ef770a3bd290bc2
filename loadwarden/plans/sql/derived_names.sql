SELECT DISTINCT request_id, left(source_schema || '_' || source_object, 128) AS stage_name,
       'FullLoad_' || target_object AS loader_name,
       CASE WHEN key_prefix = '' OR suffix(key_prefix, '_') THEN key_prefix ELSE coalesce(key_prefix, 'PK') || '_' END
         || target_schema || '_' || target_object
         || CASE WHEN key_suffix = '' OR prefix(key_suffix, '_') THEN key_suffix
           ELSE coalesce('_' || key_suffix, '') END
         AS key_name
FROM load_requests
