WITH days AS (
  SELECT extract_date AS day, lag(extract_date) OVER (ORDER BY extract_date) AS previous
  FROM (SELECT DISTINCT extract_date FROM account_extracts)
  QUALIFY previous IS NOT NULL
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY extract_date, account_code) AS copies
  FROM account_extracts
  WHERE account_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_date, account_code) = 1
),
compared AS (
  SELECT day AS extract_date, account_code,
         CASE WHEN a.copies IS NULL THEN 'inserted' WHEN b.copies IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_kind,
         CASE WHEN a.copies = b.copies THEN concat_ws(',',
           CASE WHEN a.holder_name IS DISTINCT FROM b.holder_name THEN 'holder_name' END,
           CASE WHEN a.region_code IS DISTINCT FROM b.region_code THEN 'region_code' END,
           CASE WHEN a.branch_no IS DISTINCT FROM b.branch_no THEN 'branch_no' END,
           CASE WHEN a.balance IS DISTINCT FROM b.balance THEN 'balance' END,
           CASE WHEN a.opened_on IS DISTINCT FROM b.opened_on THEN 'opened_on' END) END AS changed_columns
  FROM (FROM counted JOIN days ON extract_date = previous) a
  FULL JOIN (FROM counted JOIN days ON extract_date = day) b USING (day, account_code)
  WHERE greatest(a.copies, b.copies) = 1
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
