SELECT journal_id AS entry_no, line_no AS entry_line, account_code AS account,
       coalesce(posted_on, entered_at::DATE) AS booked_on, round(amount, 2)::DECIMAL(19, 2) AS entry_value,
       memo AS note, NULL::VARCHAR AS reviewer
FROM ledger_lines
