-- Shortest of 3, 5, 10 and 30 minutes whose window holds 60 rows.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 MINUTE AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND workspace_id IS NOT NULL AND workspace_id <> ''
),
c AS (SELECT workspace_id,
  count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 3 MINUTE) AS n3,
  count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 5 MINUTE) AS n5,
  count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 10 MINUTE) AS n10,
  count(*) AS n30 FROM s GROUP BY workspace_id)
SELECT workspace_id,
  CASE WHEN n3 >= 60 THEN 3 WHEN n5 >= 60 THEN 5 WHEN n10 >= 60 THEN 10 WHEN n30 >= 60 THEN 30 END AS lookback_minutes,
  CASE WHEN n3 >= 60 THEN n3 WHEN n5 >= 60 THEN n5 WHEN n10 >= 60 THEN n10 ELSE n30 END AS rows
FROM c
