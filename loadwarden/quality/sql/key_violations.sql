SELECT extract_date, account_code, count(*) AS row_count,
       if(account_code IS NULL, 'null_key', 'duplicate') AS violation
FROM account_extracts
GROUP BY extract_date, account_code
HAVING account_code IS NULL OR count(*) > 1
