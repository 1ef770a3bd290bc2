SELECT 'stopped' AS phase, journal_id, line_no, amount,
       TIMESTAMP '2024-01-29 02:00:00' AS CreateETLDate, 20240129::BIGINT AS CreateETLKey
FROM ledger_lines
UNION ALL
SELECT 'resumed', journal_id, line_no, amount, TIMESTAMP '2024-01-30 02:00:00', 20240130 FROM ledger_lines
