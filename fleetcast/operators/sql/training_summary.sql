-- Retraining outcome counts: machines with 61 or more rows and every channel succeed, the rest are skipped.
WITH s AS (
  SELECT DISTINCT ON (seq) * FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
m AS (
  SELECT workspace_id, count(*) AS n,
    count(CASE WHEN isnan("current") THEN NULL ELSE "current" END) > 0 AND count(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END) > 0 AND count(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END) > 0 AND count(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END) > 0 AND count(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END) > 0 AND count(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END) > 0 AS all_channels
  FROM s GROUP BY workspace_id
)
SELECT count(*) FILTER (WHERE n >= 61 AND all_channels) AS successful,
       count(*) FILTER (WHERE NOT (n >= 61 AND all_channels)) AS skipped,
       0 AS failed, count(*) AS total
FROM m
