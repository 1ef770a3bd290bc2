-- Every code has a state on every date on which it is not repeated: its row, or null if it is absent.
WITH states AS (
  SELECT account_code, extract_date, any_value(content) AS content
  FROM (SELECT DISTINCT account_code, unnest((SELECT list(DISTINCT extract_date) FROM account_extracts)) AS extract_date
        FROM account_extracts WHERE account_code IS NOT NULL)
  LEFT JOIN (SELECT account_code, extract_date,
                    struct_pack(holder_name, region_code, branch_no, balance, opened_on) AS content
             FROM account_extracts) USING (account_code, extract_date)
  GROUP BY ALL
  HAVING count(*) = 1
),
changes AS (
  FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY account_code ORDER BY extract_date)
)
SELECT account_code, content.*, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY account_code ORDER BY extract_date) AS valid_to
FROM changes
QUALIFY content IS NOT NULL
