WITH keys AS (
  SELECT * FROM cat_index_columns k
  WHERE index_id = (SELECT min(i.index_id) FROM cat_indexes i
                    WHERE i.is_primary_key AND i.database_id = k.database_id AND i.object_id = k.object_id)
),
described AS (
  SELECT c.*, t.name AS type_name, k.key_ordinal,
         t.name || CASE
           WHEN t.name = 'datetime2' THEN format('({})', c.scale)
           WHEN t.name IN ('decimal', 'numeric') THEN format('({},{})', c.precision, c.scale)
           WHEN t.name NOT IN ('char', 'varchar', 'nchar', 'nvarchar') THEN ''
           WHEN c.max_length = -1 THEN '(MAX)'
           ELSE format('({})', c.max_length // if(t.name LIKE 'n%', 2, 1)) END AS declared
  FROM cat_columns c
  JOIN cat_types t USING (database_id, user_type_id)
  LEFT JOIN keys k USING (database_id, object_id, column_id)
)
SELECT database_id, object_id,
       string_agg(c.name || ' ' || declared || if(key_ordinal IS NULL, ' NULL', ' NOT NULL'), ',' ORDER BY column_id)
         AS definitions,
       coalesce(string_agg(c.name, ',' ORDER BY key_ordinal, column_id) FILTER (key_ordinal IS NOT NULL), '')
         AS key_columns,
       coalesce(string_agg(c.name, ',' ORDER BY column_id) FILTER (key_ordinal IS NULL), '') AS other_columns,
       concat_ws(',', string_agg(c.name, ',' ORDER BY column_id)
                        FILTER (lower(rtrim(c.name, ' ')) NOT IN ('createetldate', 'createetlkey')),
                 'CreateETLDate', 'CreateETLKey') AS load_columns
FROM described c JOIN cat_objects o USING (database_id, object_id)
WHERE o.type IN ('U', 'V')
GROUP BY ALL
