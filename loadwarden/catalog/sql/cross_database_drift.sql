WITH named AS (
  SELECT database_id, object_id, lower(rtrim(s.name, ' ')) AS schema_name, lower(rtrim(o.name, ' ')) AS table_name
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
  WHERE o.type = 'U' AND d.state = 0 AND database_id > 4
),
counted AS (
  SELECT *, count(DISTINCT database_id) OVER (PARTITION BY schema_name, table_name) AS table_databases FROM named
)
SELECT schema_name, table_name, lower(rtrim(c.name, ' ')) AS column_name, table_databases,
       count(DISTINCT database_id) AS column_databases,
       count(DISTINCT (t.name, c.max_length, c.precision, c.scale)) AS type_variants
FROM counted JOIN cat_columns c USING (database_id, object_id) LEFT JOIN cat_types t USING (database_id, user_type_id)
WHERE column_name NOT IN ('createetldate', 'createetlkey') AND table_databases >= 2
GROUP BY ALL
HAVING column_databases < table_databases OR type_variants > 1
