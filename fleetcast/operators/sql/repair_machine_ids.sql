WITH registered AS (SELECT DISTINCT workspace_id AS id, lower(regexp_replace(workspace_id, '^\s+|\s+$', '', 'g')) AS plain FROM models),
sent AS (
  SELECT workspace_id, lower(regexp_replace(workspace_id, '^\s+|\s+$', '', 'g')) AS plain, count(DISTINCT seq) AS readings
  FROM readings WHERE workspace_id NOT IN (SELECT id FROM registered) GROUP BY 1, 2
)
SELECT workspace_id, CASE WHEN count(*) = 1 THEN min(id) END AS registered_id, count(*) AS candidates, any_value(readings) AS readings
FROM sent JOIN registered USING (plain) WHERE plain != '' GROUP BY workspace_id
