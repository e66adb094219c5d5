-- Series rows scaled and clipped with the scaler of each machine's newest model.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
b AS (SELECT workspace_id, list_filter(scaler, lambda e: e.channel = 'current')[1].lo AS lo_current, list_filter(scaler, lambda e: e.channel = 'current')[1].hi AS hi_current,
    list_filter(scaler, lambda e: e.channel = 'accX')[1].lo AS lo_accX, list_filter(scaler, lambda e: e.channel = 'accX')[1].hi AS hi_accX,
    list_filter(scaler, lambda e: e.channel = 'accY')[1].lo AS lo_accY, list_filter(scaler, lambda e: e.channel = 'accY')[1].hi AS hi_accY,
    list_filter(scaler, lambda e: e.channel = 'accZ')[1].lo AS lo_accZ, list_filter(scaler, lambda e: e.channel = 'accZ')[1].hi AS hi_accZ,
    list_filter(scaler, lambda e: e.channel = 'tempA')[1].lo AS lo_tempA, list_filter(scaler, lambda e: e.channel = 'tempA')[1].hi AS hi_tempA,
    list_filter(scaler, lambda e: e.channel = 'tempB')[1].lo AS lo_tempB, list_filter(scaler, lambda e: e.channel = 'tempB')[1].hi AS hi_tempB FROM newest),
s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
)
SELECT s.workspace_id, s.ts, s.seq,
  CASE WHEN (s."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END IS NULL OR isnan((s."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END) THEN (s."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END WHEN (s."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END < 0 THEN 0.0 WHEN (s."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END > 1 THEN 1.0 ELSE (s."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END END AS "current", CASE WHEN (s."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END IS NULL OR isnan((s."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END) THEN (s."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END WHEN (s."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END < 0 THEN 0.0 WHEN (s."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END > 1 THEN 1.0 ELSE (s."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END END AS "accX", CASE WHEN (s."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END IS NULL OR isnan((s."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END) THEN (s."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END WHEN (s."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END < 0 THEN 0.0 WHEN (s."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END > 1 THEN 1.0 ELSE (s."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END END AS "accY", CASE WHEN (s."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END IS NULL OR isnan((s."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END) THEN (s."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END WHEN (s."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END < 0 THEN 0.0 WHEN (s."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END > 1 THEN 1.0 ELSE (s."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END END AS "accZ", CASE WHEN (s."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END IS NULL OR isnan((s."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END) THEN (s."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END WHEN (s."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END < 0 THEN 0.0 WHEN (s."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END > 1 THEN 1.0 ELSE (s."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END END AS "tempA", CASE WHEN (s."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END IS NULL OR isnan((s."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END) THEN (s."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END WHEN (s."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END < 0 THEN 0.0 WHEN (s."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END > 1 THEN 1.0 ELSE (s."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END END AS "tempB"
FROM s JOIN b USING (workspace_id)
