WITH entered AS (
  SELECT (10 ** (6 - least(min(c.scale), 6)))::BIGINT AS unit
  FROM cat_columns c JOIN cat_objects o USING (database_id, object_id) JOIN cat_databases d USING (database_id)
  WHERE d.name = 'Finance' AND lower(o.name) = 'ledger_lines' AND c.name = 'entered_at'
)
SELECT l.* REPLACE (
         date_trunc('minute', entered_at) + to_microseconds((microsecond(entered_at) + unit // 2) // unit * unit)
         AS entered_at),
       TIMESTAMP '2024-01-31 12:00:00' AS CreateETLDate, 20240131::BIGINT AS CreateETLKey
FROM ledger_lines l, entered
