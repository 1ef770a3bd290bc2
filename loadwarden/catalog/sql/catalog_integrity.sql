WITH dangling(database_id, object_id, problem) AS (
  SELECT database_id, object_id, 'object_without_database'
  FROM cat_objects ANTI JOIN cat_databases USING (database_id)
  UNION ALL
  SELECT database_id, object_id, 'object_without_schema'
  FROM cat_objects ANTI JOIN cat_schemas USING (database_id, schema_id)
  UNION ALL
  SELECT database_id, object_id, 'column_without_object'
  FROM cat_columns ANTI JOIN cat_objects USING (database_id, object_id)
  UNION ALL
  SELECT database_id, object_id, 'column_without_type'
  FROM cat_columns ANTI JOIN cat_types USING (database_id, user_type_id)
  UNION ALL
  SELECT database_id, object_id, 'index_without_object'
  FROM cat_indexes ANTI JOIN cat_objects USING (database_id, object_id)
  UNION ALL
  SELECT database_id, object_id, 'entry_without_index'
  FROM cat_index_columns ANTI JOIN cat_indexes USING (database_id, object_id, index_id)
  UNION ALL
  SELECT database_id, object_id, 'entry_without_column'
  FROM cat_index_columns ANTI JOIN cat_columns USING (database_id, object_id, column_id)
)
SELECT database_id, problem, count(*) AS row_count, count(DISTINCT object_id) AS object_count
FROM dangling
GROUP BY ALL
