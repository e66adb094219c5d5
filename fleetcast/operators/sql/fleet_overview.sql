-- One card per modelled machine: newest issue's status, scores and trends, or loading.
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
st AS (SELECT workspace_id, step, max(anomaly_score) AS score FROM li WHERE anomaly_score IS NOT NULL GROUP BY ALL),
h AS (SELECT workspace_id, any_value(issued_at) AS issued_at, max(alert) AS alert FROM li GROUP BY ALL),
sc AS (SELECT h.workspace_id, h.issued_at, h.alert, max(st.score) AS max_score, avg(st.score) AS mean_score
       FROM h LEFT JOIN st USING (workspace_id) GROUP BY ALL),
e AS (SELECT workspace_id,
        arg_min(yhat_scaled, step) FILTER (WHERE channel = 'current') AS cf,
        arg_max(yhat_scaled, step) FILTER (WHERE channel = 'current') AS cl,
        arg_min(yhat_scaled, step) FILTER (WHERE channel = 'tempA') AS tf,
        arg_max(yhat_scaled, step) FILTER (WHERE channel = 'tempA') AS tl
      FROM li GROUP BY ALL),
w AS (SELECT DISTINCT workspace_id FROM models WHERE workspace_id IS NOT NULL)
SELECT w.workspace_id,
  array_to_string(list_transform(string_split(w.workspace_id, '-'), lambda p: upper(p[1:1]) || p[2:]), ' ') AS display_name,
  CASE WHEN sc.issued_at IS NULL THEN 'loading' ELSE 'ready' END AS state,
  sc.issued_at,
  CASE WHEN sc.issued_at IS NULL THEN NULL
       WHEN sc.alert IS NOT NULL AND sc.alert <> '' THEN
         CASE WHEN contains(sc.alert, 'Critical') OR contains(sc.alert, 'High') THEN 'critical'
              WHEN contains(sc.alert, 'Warning') OR contains(sc.alert, 'Medium') THEN 'warning' ELSE 'normal' END
       WHEN sc.max_score > 0.7 THEN 'critical' WHEN sc.max_score > 0.5 THEN 'warning' ELSE 'normal' END AS status,
  CASE WHEN sc.issued_at IS NOT NULL THEN coalesce(sc.mean_score, 0.1) END AS score_mean,
  CASE WHEN sc.issued_at IS NOT NULL THEN coalesce(sc.max_score, 0.1) END AS score_max,
  CASE WHEN sc.issued_at IS NOT NULL THEN CASE WHEN isnan(e.cf) OR isnan(e.cl) OR e.cf IS NULL OR e.cl IS NULL THEN NULL WHEN e.cf = 0 THEN CASE WHEN e.cl > 0 THEN 'up' WHEN e.cl < 0 THEN 'down' ELSE 'stable' END WHEN abs((e.cl - e.cf) / e.cf * 100) < 1 THEN 'stable' WHEN (e.cl - e.cf) / e.cf * 100 > 0 THEN 'up' ELSE 'down' END END AS current_trend,
  CASE WHEN sc.issued_at IS NOT NULL THEN CASE WHEN isnan(e.tf) OR isnan(e.tl) OR e.tf IS NULL OR e.tl IS NULL THEN NULL WHEN e.tf = 0 THEN CASE WHEN e.tl > 0 THEN 'up' WHEN e.tl < 0 THEN 'down' ELSE 'stable' END WHEN abs((e.tl - e.tf) / e.tf * 100) < 1 THEN 'stable' WHEN (e.tl - e.tf) / e.tf * 100 > 0 THEN 'up' ELSE 'down' END END AS "tempA_trend"
FROM w LEFT JOIN sc USING (workspace_id) LEFT JOIN e USING (workspace_id)
