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
SELECT d.name AS DbName, s.name AS SchemaName, o.name AS ObjectName, c.name AS ColumnName,
       column_id AS ColumnOrdinal, type_name AS DataTypeName, max_length AS DataTypeLength,
       c.precision AS DataTypePrecision, scale AS DataTypeScale, collation_name AS ColumnCollation,
       is_nullable AS ColumnNullable, key_ordinal AS PrimaryKeyColumnOrdinal,
       declared || if(key_ordinal IS NULL, ' NULL', ' NOT NULL') AS DDLDataType
FROM described c
JOIN cat_objects o USING (database_id, object_id)
JOIN cat_schemas s USING (database_id, schema_id)
JOIN cat_databases d USING (database_id)
