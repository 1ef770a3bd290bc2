WITH runs AS (
  SELECT *, [lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
             lower(rtrim(package_name, ' '))] AS package
  FROM executions
  WHERE starts_with(lower(package_name), 'masterpackage')
),
days AS (SELECT unnest(generate_series(DATE '2023-12-04', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS report_date),
known AS (
  SELECT report_date, package, max(execution_id) AS exec_id, max(execution_id) FILTER (status = 7) AS success_id
  FROM days JOIN runs ON start_time::DATE <= report_date
  GROUP BY ALL
)
SELECT report_date, package[1] AS folder_name, package[2] AS project_name, package[3] AS package_name,
       exec_id, status, CASE WHEN status IS DISTINCT FROM 7 THEN coalesce(success_id, 0) END AS ls_exec_id
FROM known JOIN executions ON exec_id = execution_id
