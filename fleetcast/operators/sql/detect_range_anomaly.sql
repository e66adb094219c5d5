-- Out-of-range steps per channel of each machine's newest issue and the 30 percent flags.
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
c AS (SELECT workspace_id, channel, count(*) AS steps,
             count(*) FILTER (WHERE yhat_scaled < 0 OR (yhat_scaled > 1 AND NOT isnan(yhat_scaled))) AS out_steps
      FROM li GROUP BY ALL)
SELECT workspace_id, channel, steps, out_steps, out_steps >= 0.3 * steps AS flagged,
       bool_or(out_steps >= 0.3 * steps) OVER (PARTITION BY workspace_id) AS workspace_flagged
FROM c
