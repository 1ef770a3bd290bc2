SELECT database_id, object_id, column_id, t.name AS type_name,
       CASE WHEN t.name = 'bit' THEN 'boolean'
            WHEN t.name = 'tinyint' THEN 'smallint'
            WHEN t.name IN ('smallint', 'int', 'bigint', 'date') THEN t.name
            WHEN t.name = 'real' THEN 'float'
            WHEN t.name = 'float' THEN 'double'
            WHEN t.name IN ('decimal', 'numeric') THEN format('decimal({},{})', c.precision, c.scale)
            WHEN t.name = 'money' THEN 'decimal(19,4)'
            WHEN t.name = 'smallmoney' THEN 'decimal(10,4)'
            WHEN t.name IN ('datetime', 'datetime2', 'smalldatetime') THEN 'timestamp_ntz'
            WHEN t.name = 'datetimeoffset' THEN 'timestamp'
            WHEN t.name IN ('binary', 'varbinary', 'image', 'timestamp') THEN 'binary'
            WHEN t.name IN ('char', 'varchar', 'nchar', 'nvarchar', 'text', 'ntext', 'xml', 'uniqueidentifier', 'time')
              THEN 'string' END AS target_type,
       CASE WHEN max_length = -1 THEN NULL
            WHEN t.name IN ('char', 'varchar') THEN max_length
            WHEN t.name IN ('nchar', 'nvarchar') THEN max_length // 2 END AS max_chars
FROM cat_columns c LEFT JOIN cat_types t USING (database_id, user_type_id)
