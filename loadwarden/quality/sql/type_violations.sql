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
cells AS (
  SELECT extract_date,
         unnest(['account_code', 'holder_name', 'region_code', 'branch_no', 'balance', 'opened_on']) AS column_name,
         unnest([account_code, holder_name, region_code, branch_no, balance, opened_on]) AS raw_value,
         unnest([code IS NULL, holder IS NULL, region IS NULL, branch IS NULL, amount IS NULL, opened IS NULL]) AS lost
  FROM typed
)
SELECT extract_date, column_name, raw_value,
       if(column_name IN ('branch_no', 'balance', 'opened_on'), 'not_convertible', 'too_long') AS problem,
       count(*) AS row_count
FROM cells
WHERE lost AND raw_value IS NOT NULL
GROUP BY ALL
