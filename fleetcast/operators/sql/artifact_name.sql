-- Model directory and scaler file names of every registered version.
SELECT DISTINCT workspace_id, version,
  'model_' || workspace_id || '_' || strftime(version AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS model_name,
  'scaler_' || workspace_id || '_' || strftime(version AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.pkl' AS scaler_name
FROM models
