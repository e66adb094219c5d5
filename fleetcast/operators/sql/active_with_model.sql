-- Machines with readings in the last hour and a model, and whether they fill a context.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
r AS (
  SELECT workspace_id, count(DISTINCT seq) AS recent_rows FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 MINUTE AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND workspace_id IS NOT NULL AND workspace_id <> ''
  GROUP BY workspace_id
)
SELECT workspace_id, recent_rows, config.context_length AS context_length,
       recent_rows >= config.context_length AS ready
FROM r JOIN newest USING (workspace_id)
