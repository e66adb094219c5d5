-- Sorted machine ids with a model, their number and the serving settings.
SELECT coalesce(list(DISTINCT workspace_id ORDER BY workspace_id) FILTER (WHERE workspace_id IS NOT NULL), []) AS workspaces,
       count(DISTINCT workspace_id) AS total, 10 AS interval_seconds, 60 AS lookback_minutes
FROM models
