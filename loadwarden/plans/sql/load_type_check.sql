WITH objects AS (
  SELECT o.*, [lower(rtrim(d.name, ' ')), lower(rtrim(s.name, ' ')), lower(rtrim(o.name, ' '))] AS address
  FROM cat_objects o JOIN cat_schemas s USING (database_id, schema_id) JOIN cat_databases d USING (database_id)
),
requests AS (
  SELECT DISTINCT request_id, kind,
         [lower(rtrim(coalesce(source_database, target_database), ' ')),
          lower(rtrim(source_schema, ' ')), lower(rtrim(source_object, ' '))] AS source,
         [lower(rtrim(target_database, ' ')), lower(rtrim(target_schema, ' ')),
          lower(rtrim(target_object, ' '))] AS target,
         coalesce(string_split(nullif(regexp_replace(trim(source_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS sources,
         coalesce(string_split(nullif(regexp_replace(trim(target_columns, E'\t\n\r '), ',$', ''), ''), ','), [])
           .list_transform(lambda item: lower(rtrim(trim(item, E'\t\n\r '), ' '))) AS targets
  FROM load_requests
),
pairs AS (
  SELECT *, generate_subscripts(sources, 1)::INT AS item_no, unnest(sources) AS source_item,
         unnest(targets) AS target_item
  FROM requests
  WHERE kind = 'load'
),
limits(type_name, family, low, high, digits, letters) AS (VALUES
  ('bit', 'bit', NULL::DOUBLE, NULL::DOUBLE, NULL, 1),
  ('tinyint', 'decimal', 0, 255, 0, 3),
  ('smallint', 'decimal', -32768, 32767, 0, 6),
  ('int', 'decimal', -(2 ** 31), 2 ** 31 - 1, 0, 11),
  ('bigint', 'decimal', -(2 ** 63), 2 ** 63 - 1, 0, 20),
  ('smallmoney', 'decimal', -214748.3648, 214748.3647, 4, 12),
  ('money', 'decimal', -(2 ** 63) / 10000, 2 ** 63 / 10000, 4, 21),
  ('real', 'float', -3.4e38, 3.4e38, 7, 14),
  ('float', 'float', -1.7e308, 1.7e308, 15, 24),
  ('date', 'date', NULL, NULL, NULL, 10),
  ('smalldatetime', 'datetime', 1900, 2079, -1, 19),
  ('datetime', 'datetime', 1753, 9999, 3, 23),
  ('datetime2', 'datetime', 1, 9999, NULL, 19),
  ('datetimeoffset', 'datetimeoffset', NULL, NULL, NULL, 26),
  ('time', 'time', NULL, NULL, NULL, 8),
  ('uniqueidentifier', 'uniqueidentifier', NULL, NULL, NULL, 36)
),
known AS (
  SELECT address, lower(rtrim(c.name, ' ')) AS item, c.is_nullable, t.name IN ('nchar', 'nvarchar', 'ntext') AS is_wide,
         t.name IN ('decimal', 'numeric') AS is_decimal, t.name IN ('datetime2', 'datetimeoffset', 'time') AS is_scaled,
         CASE WHEN t.name IN ('char', 'varchar') THEN nullif(max_length, -1)
              WHEN t.name IN ('nchar', 'nvarchar') THEN nullif(max_length, -1) // 2 END AS chars,
         CASE WHEN is_decimal THEN 'decimal'
              WHEN is_wide OR t.name IN ('char', 'varchar') THEN 'text'
              WHEN t.name IN ('varbinary', 'image', 'timestamp') THEN 'binary'
              ELSE coalesce(l.family, t.name) END AS kin,
         if(is_decimal, 10 ** (c.precision - c.scale) - 10 ** (-c.scale), high) AS most,
         if(is_decimal, -most, low) AS least,
         if(is_decimal OR is_scaled, c.scale, digits) AS places,
         CASE WHEN is_decimal THEN c.precision + 1 + sign(c.scale)
              WHEN is_scaled THEN letters + c.scale + sign(c.scale)
              WHEN t.name IN ('text', 'ntext', 'xml', 'image') THEN 1e9
              WHEN kin = 'binary' THEN coalesce(nullif(max_length, -1), 1e9)
              WHEN kin = 'text' THEN coalesce(chars, 1e9)
              ELSE letters END AS width,
         t.name || CASE
           WHEN t.name = 'datetime2' THEN format('({})', c.scale)
           WHEN is_decimal THEN format('({},{})', c.precision, c.scale)
           WHEN t.name IN ('char', 'varchar', 'nchar', 'nvarchar') THEN coalesce('(' || chars || ')', '(MAX)')
           ELSE '' END || if(is_nullable, ' NULL', ' NOT NULL') AS declared
  FROM objects JOIN cat_columns c USING (database_id, object_id) JOIN cat_types t USING (database_id, user_type_id)
  LEFT JOIN limits l ON l.type_name = t.name
  WHERE type IN ('U', 'V')
  QUALIFY row_number() OVER (PARTITION BY address, item ORDER BY database_id, object_id, column_id) = 1
),
risks AS (
  SELECT request_id, item_no, s.declared AS source_type, t.declared AS target_type,
         unnest([
           CASE WHEN s.kin <> t.kin OR (s.is_wide AND NOT t.is_wide) THEN 'conversion' END,
           CASE WHEN s.width > t.width AND (t.kin = 'text' OR (s.kin = 'binary' AND t.kin = 'binary'))
                THEN 'too_long' END,
           CASE WHEN s.kin = t.kin AND (s.most > t.most OR s.least < t.least) THEN 'overflow' END,
           CASE WHEN s.kin = t.kin AND s.places > t.places THEN 'rounded' END,
           CASE WHEN s.is_nullable AND NOT t.is_nullable THEN 'null' END]) AS risk
  FROM pairs
  JOIN known s ON s.address = source AND s.item = source_item
  JOIN known t ON t.address = target AND t.item = target_item
)
SELECT * FROM risks WHERE risk IS NOT NULL
