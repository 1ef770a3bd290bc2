WITH sources(source_schema, source, key) AS (
  VALUES ('gl', 'ledger_lines', ['line_no', 'journal_id']), ('dbo', 'executions', ['execution_id']),
         ('dbo', 'account_extracts', [])
),
listed AS (
  SELECT source_schema, source, key,
         list(column_name ORDER BY ordinal_position) || ['createetldate', 'createetlkey'] AS names
  FROM sources JOIN information_schema.columns ON table_name = source
  GROUP BY ALL
),
stored AS (
  SELECT unnest([source_schema, 'stage']) AS schema_name,
         unnest([source, source_schema || '_' || source]) AS table_name, key, names
  FROM listed
),
described AS (SELECT *, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM stored)
SELECT schema_name, table_name, column_no, column_name, list_position(key, column_name) AS key_ordinal,
       list_contains(key, column_name) AS required
FROM described
