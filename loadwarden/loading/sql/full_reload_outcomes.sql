WITH counted AS (SELECT *, count(*) OVER (PARTITION BY extract_date, account_code) AS copies FROM account_extracts),
attempts AS (
  SELECT extract_date, count(*) AS source_rows,
         count(*) FILTER (account_code IS NULL OR copies > 1) AS bad_key_rows,
         count(*) FILTER (holder_name IS NULL) AS null_holder_rows,
         if(bad_key_rows + null_holder_rows = 0, 'committed', 'rolled_back') AS outcome
  FROM counted
  GROUP BY extract_date
)
SELECT a.*, live.extract_date AS live_extract_date, coalesce(live.source_rows, 0) AS target_rows
FROM attempts a
ASOF LEFT JOIN (FROM attempts WHERE outcome = 'committed') live ON a.extract_date >= live.extract_date
