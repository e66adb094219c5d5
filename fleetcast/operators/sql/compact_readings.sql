-- One row per series and time; each channel keeps its last non-null write.
SELECT workspace_id, sensor_type, ts, max(seq) AS seq,
  arg_max("current", seq) FILTER (WHERE "current" IS NOT NULL) AS "current",
  arg_max("accX", seq) FILTER (WHERE "accX" IS NOT NULL) AS "accX",
  arg_max("accY", seq) FILTER (WHERE "accY" IS NOT NULL) AS "accY",
  arg_max("accZ", seq) FILTER (WHERE "accZ" IS NOT NULL) AS "accZ",
  arg_max("tempA", seq) FILTER (WHERE "tempA" IS NOT NULL) AS "tempA",
  arg_max("tempB", seq) FILTER (WHERE "tempB" IS NOT NULL) AS "tempB"
FROM readings GROUP BY workspace_id, sensor_type, ts
