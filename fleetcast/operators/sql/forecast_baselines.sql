-- Context-mean forecast of every served machine, scaled and in units.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
b AS (SELECT workspace_id, config.context_length AS C, config.prediction_length AS H, list_filter(scaler, lambda e: e.channel = 'current')[1].lo AS lo_current, list_filter(scaler, lambda e: e.channel = 'current')[1].hi AS hi_current,
    list_filter(scaler, lambda e: e.channel = 'accX')[1].lo AS lo_accX, list_filter(scaler, lambda e: e.channel = 'accX')[1].hi AS hi_accX,
    list_filter(scaler, lambda e: e.channel = 'accY')[1].lo AS lo_accY, list_filter(scaler, lambda e: e.channel = 'accY')[1].hi AS hi_accY,
    list_filter(scaler, lambda e: e.channel = 'accZ')[1].lo AS lo_accZ, list_filter(scaler, lambda e: e.channel = 'accZ')[1].hi AS hi_accZ,
    list_filter(scaler, lambda e: e.channel = 'tempA')[1].lo AS lo_tempA, list_filter(scaler, lambda e: e.channel = 'tempA')[1].hi AS hi_tempA,
    list_filter(scaler, lambda e: e.channel = 'tempB')[1].lo AS lo_tempB, list_filter(scaler, lambda e: e.channel = 'tempB')[1].hi AS hi_tempB FROM newest),
s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 MINUTE AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
r AS (
  SELECT s.*, b.*  EXCLUDE (workspace_id),
         row_number() OVER (PARTITION BY s.workspace_id ORDER BY s.ts DESC, s.seq DESC) AS rn,
         count(*) OVER (PARTITION BY s.workspace_id) AS n
  FROM s JOIN b USING (workspace_id)
),
ctx AS (
  SELECT workspace_id, ts, seq, rn, C, H, lo_current, hi_current, lo_accX, hi_accX, lo_accY, hi_accY, lo_accZ, hi_accZ, lo_tempA, hi_tempA, lo_tempB, hi_tempB,
    CASE WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END IS NULL OR isnan((r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END) THEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END < 0 THEN 0.0 WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END > 1 THEN 1.0 ELSE (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END END AS "current", CASE WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END IS NULL OR isnan((r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END) THEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END < 0 THEN 0.0 WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END > 1 THEN 1.0 ELSE (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END END AS "accX", CASE WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END IS NULL OR isnan((r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END) THEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END < 0 THEN 0.0 WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END > 1 THEN 1.0 ELSE (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END END AS "accY", CASE WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END IS NULL OR isnan((r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END) THEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END < 0 THEN 0.0 WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END > 1 THEN 1.0 ELSE (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END END AS "accZ", CASE WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END IS NULL OR isnan((r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END) THEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END < 0 THEN 0.0 WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END > 1 THEN 1.0 ELSE (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END END AS "tempA", CASE WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END IS NULL OR isnan((r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END) THEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END < 0 THEN 0.0 WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END > 1 THEN 1.0 ELSE (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END END AS "tempB"
  FROM r WHERE n >= C AND rn <= C
),
cells AS (
  SELECT workspace_id, C, H, channel, v,
    CASE channel WHEN 'current' THEN lo_current WHEN 'accX' THEN lo_accX WHEN 'accY' THEN lo_accY WHEN 'accZ' THEN lo_accZ WHEN 'tempA' THEN lo_tempA WHEN 'tempB' THEN lo_tempB END AS lo,
    CASE channel WHEN 'current' THEN hi_current WHEN 'accX' THEN hi_accX WHEN 'accY' THEN hi_accY WHEN 'accZ' THEN hi_accZ WHEN 'tempA' THEN hi_tempA WHEN 'tempB' THEN hi_tempB END AS hi
  FROM ctx UNPIVOT INCLUDE NULLS (v FOR channel IN ("current", "accX", "accY", "accZ", "tempA", "tempB"))
),
m AS (
  SELECT workspace_id, channel, any_value(H) AS H, any_value(lo) AS lo, any_value(hi) AS hi,
         avg(CASE WHEN isnan(v) THEN NULL ELSE v END) AS mu
  FROM cells GROUP BY workspace_id, channel
)
SELECT workspace_id, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS issued_at, CAST(step AS INTEGER) AS step, channel,
       mu AS yhat_scaled, lo + mu * CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS yhat
FROM m, range(1, H + 1) t(step)
