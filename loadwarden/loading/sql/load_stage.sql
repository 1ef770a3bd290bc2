SELECT journal_id, line_no, account_code, amount, posted_on,
       TIMESTAMP '2024-01-31 12:00:00.123' AS CreateETLDate, 20240131::BIGINT AS CreateETLKey
FROM ledger_lines
