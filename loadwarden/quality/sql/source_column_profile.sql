WITH cells AS (
  SELECT extract_date,
         unnest(['account_code', 'holder_name', 'region_code', 'branch_no', 'balance', 'opened_on']) AS column_name,
         unnest([account_code, holder_name, region_code, branch_no, balance, opened_on]) AS raw_value
  FROM account_extracts
),
counted AS (
  SELECT *, trim(raw_value, E'\t\n\r ') AS trimmed,
         count(raw_value) OVER (PARTITION BY extract_date, column_name, raw_value) AS frequency
  FROM cells
)
SELECT extract_date, column_name, count(*) FILTER (raw_value IS NULL) AS null_count,
       count(*) FILTER (trimmed = '') AS blank_count,
       count(*) FILTER (trimmed <> '' AND trimmed <> raw_value) AS padded_count,
       count(DISTINCT raw_value) AS distinct_count, max(length(raw_value))::INT AS max_chars,
       first(raw_value ORDER BY frequency DESC, raw_value) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY ALL
