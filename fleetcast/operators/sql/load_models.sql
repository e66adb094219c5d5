-- Serving status of each machine's newest model.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
c AS (
  SELECT workspace_id, version, backend, weights,
    len(list_intersect(list_transform(scaler, lambda s: s.channel),
        ['current', 'accX', 'accY', 'accZ', 'tempA', 'tempB'])) AS present
  FROM newest
)
SELECT workspace_id, version, backend,
  CASE WHEN present < 6 OR (backend = 'patch_linear' AND weights IS NULL) THEN 'error' ELSE 'ok' END AS status,
  CASE WHEN present < 6 THEN 'scaler_incomplete'
       WHEN backend = 'patch_linear' AND weights IS NULL THEN 'missing_weights' END AS reason
FROM c
