-- Each series row with its 1-based position in (ts, seq) order per machine.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, seq, ts, sensor_type
  FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR
    AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND workspace_id IS NOT NULL AND workspace_id <> ''
)
SELECT workspace_id, seq, ts, sensor_type,
       row_number() OVER (PARTITION BY workspace_id ORDER BY ts, seq) AS pos
FROM s
