-- Channel means (non-missing values, 3 decimals, ties to even) and row counts per machine and UTC hour.
WITH s AS (
  SELECT DISTINCT ON (seq) * FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
)
SELECT workspace_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour,
  round_even(avg(CASE WHEN isnan("current") THEN NULL ELSE "current" END) * 1000, 0) / 1000 AS "current_mean",
  round_even(avg(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END) * 1000, 0) / 1000 AS "accX_mean",
  round_even(avg(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END) * 1000, 0) / 1000 AS "accY_mean",
  round_even(avg(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END) * 1000, 0) / 1000 AS "accZ_mean",
  round_even(avg(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END) * 1000, 0) / 1000 AS "tempA_mean",
  round_even(avg(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END) * 1000, 0) / 1000 AS "tempB_mean",
  count(*) AS num_points_used
FROM s GROUP BY ALL
