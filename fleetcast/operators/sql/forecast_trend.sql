-- Direction of current and tempA over the horizon of each machine's newest issue.
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
e AS (SELECT workspace_id, channel, arg_min(yhat_scaled, step) AS "first", arg_max(yhat_scaled, step) AS "last"
      FROM li WHERE channel IN ('current', 'tempA') GROUP BY ALL)
SELECT workspace_id, channel, "first", "last",
  CASE WHEN isnan("first") OR isnan("last") OR "first" = 0 THEN NULL ELSE ("last" - "first") / "first" * 100 END AS change_pct,
  CASE WHEN isnan("first") OR isnan("last") THEN NULL
       WHEN "first" = 0 THEN CASE WHEN "last" > 0 THEN 'up' WHEN "last" < 0 THEN 'down' ELSE 'stable' END
       WHEN abs(("last" - "first") / "first" * 100) < 1 THEN 'stable'
       WHEN ("last" - "first") / "first" * 100 > 0 THEN 'up' ELSE 'down' END AS trend
FROM e
