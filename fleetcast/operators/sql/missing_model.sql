-- Machines with readings in the last 720 hours but no registered model.
SELECT workspace_id, count(DISTINCT seq) AS rows, 'no_model' AS error FROM readings
WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND workspace_id IS NOT NULL AND workspace_id <> ''
  AND workspace_id NOT IN (SELECT workspace_id FROM models WHERE workspace_id IS NOT NULL)
GROUP BY workspace_id
