WITH cells AS (
  SELECT extract_date,
         unnest(['account_code', 'holder_name', 'region_code', 'branch_no', 'balance', 'opened_on']) AS column_name,
         unnest([account_code, holder_name, region_code, branch_no, balance, opened_on]) AS raw
  FROM account_extracts
),
measured AS (
  SELECT extract_date, column_name, count(raw) = count(*) AS required, greatest(max(length(raw)), 1) AS chars,
         bool_or(regexp_matches(raw, '[^\x00-\x7F]')) AS is_wide,
         min(TRY_CAST(raw AS INT)) AS lowest, max(TRY_CAST(raw AS INT)) AS highest,
         bool_and(is_whole AND TRY_CAST(raw AS INT) IS NOT NULL) FILTER (raw IS NOT NULL) AS is_int,
         bool_and(is_whole AND TRY_CAST(raw AS BIGINT) IS NOT NULL) FILTER (raw IS NOT NULL) AS is_bigint,
         bool_and(regexp_full_match(raw, ' *[+-]?[0-9]+(\.[0-9]+)? *')) AS is_number,
         bool_and(regexp_full_match(raw, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(raw) >= '0001'
                  AND TRY_CAST(raw AS DATE) IS NOT NULL) FILTER (raw IS NOT NULL) AS is_date,
         max(length(split_part(trim(raw), '.', 2))) AS scale,
         greatest(max(length(ltrim(split_part(trim(raw), '.', 1), '+-0'))) + scale, 1) AS digits
  FROM (SELECT *, regexp_full_match(raw, ' *[+-]?[0-9]+ *') AS is_whole FROM cells)
  GROUP BY extract_date, column_name
)
SELECT extract_date, column_name,
       CASE WHEN is_int AND lowest >= 0 AND highest <= 255 THEN 'tinyint'
            WHEN is_int AND lowest >= -32768 AND highest <= 32767 THEN 'smallint'
            WHEN is_int THEN 'int'
            WHEN is_bigint THEN 'bigint'
            WHEN is_number AND digits <= 38 THEN 'decimal(' || digits || ',' || scale || ')'
            WHEN is_date THEN 'date'
            WHEN is_wide THEN 'nvarchar(' || if(chars > 4000, 'MAX', chars::VARCHAR) || ')'
            ELSE 'varchar(' || if(chars > 8000, 'MAX', chars::VARCHAR) || ')'
       END || if(required, ' NOT NULL', ' NULL') AS declared_type
FROM measured
