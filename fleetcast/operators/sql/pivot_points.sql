-- One wide row per reading with at least one non-null channel.
SELECT * EXCLUDE (n) FROM (
  SELECT DISTINCT ON (seq) workspace_id, sensor_type, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB",
    (CASE WHEN "current" IS NULL THEN 0 ELSE 1 END + CASE WHEN "accX" IS NULL THEN 0 ELSE 1 END +
     CASE WHEN "accY" IS NULL THEN 0 ELSE 1 END + CASE WHEN "accZ" IS NULL THEN 0 ELSE 1 END +
     CASE WHEN "tempA" IS NULL THEN 0 ELSE 1 END + CASE WHEN "tempB" IS NULL THEN 0 ELSE 1 END) AS n
  FROM readings) WHERE n > 0
