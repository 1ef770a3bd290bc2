WITH typed AS (
  SELECT *,
         CASE WHEN length(account_code) <= 12 THEN account_code END AS code,
         CASE WHEN length(holder_name) <= 40 THEN holder_name END AS holder,
         CASE WHEN length(region_code) <= 4 THEN rpad(region_code, 4, ' ') END AS region,
         CASE WHEN regexp_full_match(branch_no, ' *[+-]?[0-9]+ *') THEN TRY_CAST(branch_no AS INT) END AS branch,
         CASE WHEN regexp_full_match(balance, ' *[+-]?[0-9]+(\.[0-9]+)? *')
              THEN TRY_CAST(TRY_CAST(balance AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) END AS amount,
         CASE WHEN regexp_full_match(opened_on, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(opened_on) >= '0001'
              THEN TRY_CAST(opened_on AS DATE) END AS opened
  FROM account_extracts
),
judged AS (
  SELECT *, concat_ws(',',
           CASE WHEN code IS NULL THEN 'account_code' END,
           CASE WHEN holder IS NULL THEN 'holder_name' END,
           CASE WHEN region IS NULL AND region_code IS NOT NULL THEN 'region_code' END,
           CASE WHEN branch IS NULL AND branch_no IS NOT NULL THEN 'branch_no' END,
           CASE WHEN amount IS NULL AND balance IS NOT NULL THEN 'balance' END,
           CASE WHEN opened IS NULL AND opened_on IS NOT NULL THEN 'opened_on' END) AS bad_columns
  FROM typed
)
SELECT extract_date, code AS account_code, holder AS holder_name, region AS region_code, branch AS branch_no,
       amount AS balance, opened AS opened_on, bad_columns
FROM judged
