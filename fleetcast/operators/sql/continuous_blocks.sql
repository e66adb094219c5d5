-- Runs of readings split where the gap to the previous reading exceeds 60 seconds.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 60000000 THEN 1 ELSE 0 END AS start
      FROM s WINDOW w AS (PARTITION BY workspace_id ORDER BY ts, seq)),
b AS (SELECT *, sum(start) OVER (PARTITION BY workspace_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) - 1 AS block_no FROM f)
SELECT workspace_id, block_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rows FROM b GROUP BY ALL
