-- Role of each 50/10 training sequence: first floor(0.8 m) train, the rest validation.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
p AS (SELECT workspace_id, row_number() OVER (PARTITION BY workspace_id ORDER BY ts, seq) - 1 AS seq_no,
             count(*) OVER (PARTITION BY workspace_id) - 59 AS m FROM s)
SELECT workspace_id, seq_no, CASE WHEN seq_no < floor(m * 4 / 5) THEN 'train' ELSE 'validation' END AS role
FROM p WHERE m >= 1 AND seq_no < m
