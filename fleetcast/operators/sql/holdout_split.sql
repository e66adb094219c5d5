-- The newest 10 rows of machines with 60 or more rows as actuals, the 50 before them as context.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
r AS (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY ts DESC, seq DESC) AS rn,
             count(*) OVER (PARTITION BY workspace_id) AS n FROM s)
SELECT workspace_id, seq, ts, CASE WHEN rn <= 10 THEN 'actual' ELSE 'context' END AS role,
       CASE WHEN rn <= 10 THEN 11 - rn ELSE 61 - rn END AS pos
FROM r WHERE n >= 60 AND rn <= 60
