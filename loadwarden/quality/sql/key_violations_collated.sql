SELECT extract_date, lower(rtrim(account_code, ' ')) AS folded_code, count(*) AS row_count,
       count(DISTINCT account_code) AS spellings, min(account_code) AS first_spelling
FROM account_extracts
WHERE account_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
