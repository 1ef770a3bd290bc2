SELECT d.name AS DbName, s.name AS SchemaName, o.name AS TableName
FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
WHERE o.type = 'U' AND d.state = 0 AND database_id > 4
ORDER BY ALL
