WITH layouts AS (
  SELECT database_id, object_id, list_sort(list(DISTINCT lower(rtrim(c.name, ' ')))) AS layout
  FROM cat_columns c JOIN cat_objects o USING (database_id, object_id)
  WHERE o.type = 'U' AND lower(rtrim(c.name, ' ')) NOT IN ('createetldate', 'createetlkey')
  GROUP BY ALL
)
SELECT database_id, object_id, first(database_id) OVER ordered AS first_database_id,
       first(object_id) OVER ordered AS first_object_id, count(*) OVER (PARTITION BY layout) AS copies
FROM layouts
WINDOW ordered AS (PARTITION BY layout ORDER BY database_id, object_id)
QUALIFY copies > 1
