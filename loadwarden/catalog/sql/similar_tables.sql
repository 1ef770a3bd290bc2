WITH names AS (
  SELECT DISTINCT database_id, object_id, lower(rtrim(c.name, ' ')) AS item
  FROM cat_columns c JOIN cat_objects o USING (database_id, object_id)
  WHERE o.type = 'U' AND item NOT IN ('createetldate', 'createetlkey')
),
sized AS (SELECT *, count(*) OVER (PARTITION BY database_id, object_id) AS size FROM names QUALIFY size >= 5)
SELECT a.database_id AS database_id_a, a.object_id AS object_id_a,
       b.database_id AS database_id_b, b.object_id AS object_id_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.item = b.item AND (a.database_id, a.object_id) < (b.database_id, b.object_id)
GROUP BY 1, 2, 3, 4, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
