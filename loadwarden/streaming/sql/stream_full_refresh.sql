WITH sound AS (
  SELECT extract_date
  FROM account_extracts
  GROUP BY ALL
  HAVING count(holder_name) = count(*) AND count(DISTINCT account_code) = count(*) AND max(length(account_code)) <= 12
)
SELECT * EXCLUDE (extract_date), strftime(extract_date, '%Y%m%d')::BIGINT AS CreateETLKey
FROM account_extracts
WHERE extract_date = (SELECT max(extract_date) FROM sound)
