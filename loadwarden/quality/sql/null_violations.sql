WITH cells AS (
  SELECT extract_date, unnest(['account_code', 'holder_name']) AS column_name,
         unnest([account_code, holder_name]) AS value
  FROM account_extracts
)
SELECT extract_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) = count(value) AS passes
FROM cells
GROUP BY ALL
