-- Per machine and channel: minimum and maximum of the non-missing values of the series.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, seq, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
cells AS (
  SELECT workspace_id, channel, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM s UNPIVOT INCLUDE NULLS (v FOR channel IN ("current", "accX", "accY", "accZ", "tempA", "tempB"))
)
SELECT workspace_id, channel, min(v) AS lo, max(v) AS hi FROM cells GROUP BY ALL
