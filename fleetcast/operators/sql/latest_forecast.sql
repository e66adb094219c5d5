-- Rows of each machine's newest forecast issue, copies removed.
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
)
SELECT workspace_id, issued_at, model_version, step, channel, yhat_scaled, anomaly_score, alert FROM li
