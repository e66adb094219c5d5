-- Every distinct logged forecast in units, with the scaler of the model that issued it.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
atv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, version ORDER BY backend ASC, trained_rows ASC) AS _q
    FROM models) WHERE _q = 1
),
j AS (
  SELECT dl.*, coalesce(atv.scaler, newest.scaler) AS sc
  FROM dl LEFT JOIN atv ON atv.workspace_id = dl.workspace_id AND atv.version = dl.model_version
          LEFT JOIN newest ON newest.workspace_id = dl.workspace_id
),
e AS (SELECT *, list_filter(sc, lambda s: s.channel = j.channel)[1] AS b FROM j)
SELECT workspace_id, issued_at, step, channel, yhat_scaled,
       b.lo + yhat_scaled * CASE WHEN b.hi = b.lo THEN 1.0 ELSE b.hi - b.lo END AS yhat
FROM e
