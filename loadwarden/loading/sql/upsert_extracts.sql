-- A code's life starts after the last extract that lacks it. Only its unrepeated rows since then count.
WITH days AS (
  SELECT extract_date, row_number() OVER (ORDER BY extract_date DESC) AS age
  FROM (SELECT DISTINCT extract_date FROM account_extracts)
),
alive AS (
  SELECT *, (holder_name, region_code, branch_no, balance, opened_on) AS content
  FROM account_extracts JOIN days USING (extract_date)
  WHERE account_code IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY account_code ORDER BY age) = age
      AND count(*) OVER (PARTITION BY account_code, age) = 1
),
changes AS (
  SELECT *, min(extract_date) OVER life AS inserted_on
  FROM alive
  WINDOW life AS (PARTITION BY account_code ORDER BY extract_date)
  QUALIFY content IS DISTINCT FROM lag(content) OVER life
)
SELECT account_code, holder_name, region_code, branch_no, balance, opened_on,
       strftime(inserted_on, '%Y%m%d')::BIGINT AS CreateETLKey, extract_date AS changed_on
FROM changes
QUALIFY age = min(age) OVER (PARTITION BY account_code)
