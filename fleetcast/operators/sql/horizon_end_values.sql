-- Last predicted value in units per channel of each machine's newest issue, rounded for display.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
atv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, version ORDER BY backend ASC, trained_rows ASC) AS _q
    FROM models) WHERE _q = 1
),
j AS (
  SELECT li.*, coalesce(atv.scaler, newest.scaler) AS sc
  FROM li LEFT JOIN atv ON atv.workspace_id = li.workspace_id AND atv.version = li.model_version
          LEFT JOIN newest ON newest.workspace_id = li.workspace_id
),
e AS (SELECT *, list_filter(sc, lambda s: s.channel = j.channel)[1] AS b FROM j),
y AS (SELECT workspace_id, channel, step,
             b.lo + yhat_scaled * CASE WHEN b.hi = b.lo THEN 1.0 ELSE b.hi - b.lo END AS yhat FROM e),
last AS (SELECT workspace_id, channel, max(step) AS step, arg_max(yhat, step) AS v FROM y GROUP BY ALL)
SELECT workspace_id, channel, step,
  CASE WHEN channel = 'current' THEN round(v, 2) WHEN channel IN ('tempA', 'tempB') THEN round(v, 1)
       ELSE round(v, 4) END AS value
FROM last
