WITH loads AS (
  SELECT DISTINCT request_id,
         coalesce(string_split(nullif(regexp_replace(trim(source_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: trim(item, E'\t\n\r ')) AS sources,
         coalesce(string_split(nullif(regexp_replace(trim(target_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: trim(item, E'\t\n\r ')) AS targets
  FROM load_requests
  WHERE kind = 'load'
),
places AS (SELECT *, unnest(generate_series(1, greatest(len(sources), len(targets))))::INT AS item_no FROM loads)
SELECT request_id, item_no, sources[item_no] AS source_column, targets[item_no] AS target_column FROM places
