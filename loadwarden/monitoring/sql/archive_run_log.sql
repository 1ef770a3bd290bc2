WITH runs AS (
  SELECT execution_id AS operation_id,
         coalesce(status IN (3, 4, 6, 7, 9) AND end_time < '2024-01-01', false)
           AND execution_id <> max(execution_id) OVER package
           AND execution_id IS DISTINCT FROM max(execution_id) FILTER (status = 7) OVER package AS moves
  FROM executions
  WINDOW package AS (PARTITION BY lower(rtrim(folder_name, ' ')), lower(rtrim(project_name, ' ')),
                                  lower(rtrim(package_name, ' ')))
),
logged AS (SELECT operation_id, count(*) AS messages, max(message_time) < '2024-01-01' AS is_old FROM event_messages GROUP BY 1)
SELECT operation_id, if(coalesce(moves, is_old), 'archive', 'live') AS place, (moves IS NOT NULL)::BIGINT AS runs,
       coalesce(messages, 0) AS messages
FROM runs FULL JOIN logged USING (operation_id)
