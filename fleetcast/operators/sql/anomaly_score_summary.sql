-- Mean, maximum and count of the step scores of each machine's newest issue (0.1 when none).
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
st AS (SELECT workspace_id, step, max(anomaly_score) AS score FROM li WHERE anomaly_score IS NOT NULL GROUP BY ALL),
w AS (SELECT DISTINCT workspace_id FROM li)
SELECT w.workspace_id, coalesce(avg(score), 0.1) AS score_mean, coalesce(max(score), 0.1) AS score_max,
       count(score) AS scored_steps
FROM w LEFT JOIN st USING (workspace_id) GROUP BY ALL
