SELECT journal_id AS journal_no, line_no, account_code AS account,
       CASE WHEN amount > 0 THEN amount END AS debit, CASE WHEN amount < 0 THEN -amount END AS credit,
       TIMESTAMP '2024-01-31 12:00:00' AS loaded_at
FROM ledger_lines
