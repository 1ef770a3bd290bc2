WITH calls(call_no, outcome, like_table) AS (
  VALUES (1, 'created', 'ledger_lines'), (2, 'exists', 'ledger_lines'), (3, 'exists', 'ledger_lines'),
         (4, 'created', 'executions')
)
SELECT call_no, outcome, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names,
       if(outcome = 'exists', (SELECT count(*) FROM ledger_lines), 0) AS row_count
FROM calls JOIN information_schema.columns ON table_name = like_table
GROUP BY call_no, outcome
