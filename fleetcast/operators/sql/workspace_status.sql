-- Health status from the alert text and step scores of each machine's newest issue.
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
st AS (SELECT workspace_id, step, max(anomaly_score) AS score FROM li WHERE anomaly_score IS NOT NULL GROUP BY ALL),
h AS (SELECT workspace_id, issued_at, max(alert) AS alert FROM li GROUP BY ALL),
s AS (SELECT h.workspace_id, h.issued_at, h.alert, max(st.score) AS max_score
      FROM h LEFT JOIN st USING (workspace_id) GROUP BY ALL)
SELECT workspace_id, issued_at, alert, max_score,
  CASE WHEN alert IS NOT NULL AND alert <> '' THEN
         CASE WHEN contains(alert, 'Critical') OR contains(alert, 'High') THEN 'critical'
              WHEN contains(alert, 'Warning') OR contains(alert, 'Medium') THEN 'warning' ELSE 'normal' END
       WHEN max_score > 0.7 THEN 'critical' WHEN max_score > 0.5 THEN 'warning' ELSE 'normal' END AS status
FROM s
