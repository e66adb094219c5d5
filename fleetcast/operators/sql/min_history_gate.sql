-- History length per machine against the train, forecast and serving thresholds.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, seq, ts FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
)
SELECT workspace_id, count(*) AS rows, count(*) >= 60 AS can_train, count(*) >= 50 AS can_forecast,
       count(*) >= 1800 AS full_context,
       count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 MINUTE) AS recent_rows,
       count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 MINUTE) >= 50 AS can_serve
FROM s GROUP BY workspace_id
