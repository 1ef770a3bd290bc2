WITH names AS (
  SELECT unnest(range(1, 8)) AS place,
         unnest(['journal_id', 'line_no', 'account_code', 'amount', 'posted_on', 'entered_at', 'row_version']) AS name
),
texts AS (
  SELECT [journal_id::VARCHAR, line_no::VARCHAR, account_code, amount::VARCHAR, posted_on::VARCHAR,
          entered_at::VARCHAR, hex(row_version)] AS cells
  FROM ledger_lines
),
tested AS (
  SELECT a.name AS first_name, b.name AS second_name,
         count(cells) - count(cells[a.place] || cells[b.place]) AS null_rows,
         count(cells) - null_rows - count(DISTINCT hex(cells[a.place]) || ',' || cells[b.place]) AS surplus_rows
  FROM names a JOIN names b ON a.place <= b.place LEFT JOIN texts ON true
  GROUP BY 1, 2
),
single_keys AS (SELECT first_name FROM tested WHERE first_name = second_name AND null_rows + surplus_rows = 0)
SELECT concat_ws(',', first_name, nullif(second_name, first_name)) AS key_columns, null_rows, surplus_rows,
       null_rows + surplus_rows = 0 AS is_key,
       null_rows + surplus_rows = 0 AND (first_name = second_name
         OR (first_name NOT IN (FROM single_keys) AND second_name NOT IN (FROM single_keys))) AS is_minimal
FROM tested
