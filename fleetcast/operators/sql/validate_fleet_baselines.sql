-- Backtest errors of machines whose newest usable model is a baseline rule (context_mean,
-- last_value, drift), on the adaptive recent window; patch_linear machines are left out.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
usable AS (
  SELECT workspace_id, backend, config.context_length AS C, config.prediction_length AS H, list_filter(scaler, lambda e: e.channel = 'current')[1].lo AS lo_current, list_filter(scaler, lambda e: e.channel = 'current')[1].hi AS hi_current,
    list_filter(scaler, lambda e: e.channel = 'accX')[1].lo AS lo_accX, list_filter(scaler, lambda e: e.channel = 'accX')[1].hi AS hi_accX,
    list_filter(scaler, lambda e: e.channel = 'accY')[1].lo AS lo_accY, list_filter(scaler, lambda e: e.channel = 'accY')[1].hi AS hi_accY,
    list_filter(scaler, lambda e: e.channel = 'accZ')[1].lo AS lo_accZ, list_filter(scaler, lambda e: e.channel = 'accZ')[1].hi AS hi_accZ,
    list_filter(scaler, lambda e: e.channel = 'tempA')[1].lo AS lo_tempA, list_filter(scaler, lambda e: e.channel = 'tempA')[1].hi AS hi_tempA,
    list_filter(scaler, lambda e: e.channel = 'tempB')[1].lo AS lo_tempB, list_filter(scaler, lambda e: e.channel = 'tempB')[1].hi AS hi_tempB
  FROM newest WHERE list_contains(list_transform(scaler, lambda e: e.channel), 'current') AND list_contains(list_transform(scaler, lambda e: e.channel), 'accX') AND list_contains(list_transform(scaler, lambda e: e.channel), 'accY') AND list_contains(list_transform(scaler, lambda e: e.channel), 'accZ') AND list_contains(list_transform(scaler, lambda e: e.channel), 'tempA') AND list_contains(list_transform(scaler, lambda e: e.channel), 'tempB') AND NOT (backend = 'patch_linear' AND weights IS NULL)
),
s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 MINUTE AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
cnt AS (
  SELECT workspace_id,
    count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 3 MINUTE) AS n3,
    count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 5 MINUTE) AS n5,
    count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 10 MINUTE) AS n10,
    count(*) AS n30
  FROM s GROUP BY workspace_id
),
win AS (
  SELECT workspace_id,
    CASE WHEN n3 >= 60 THEN 3 WHEN n5 >= 60 THEN 5 WHEN n10 >= 60 THEN 10 WHEN n30 >= 60 THEN 30 END AS L,
    CASE WHEN n3 >= 60 THEN n3 WHEN n5 >= 60 THEN n5 WHEN n10 >= 60 THEN n10 ELSE n30 END AS n
  FROM cnt
),
j AS (SELECT * FROM win JOIN usable USING (workspace_id) WHERE L IS NOT NULL AND n >= C + H AND backend <> 'patch_linear'),
r AS (
  SELECT s.*, j.* EXCLUDE (workspace_id),
    row_number() OVER (PARTITION BY s.workspace_id ORDER BY s.ts DESC, s.seq DESC) AS rn
  FROM s JOIN j USING (workspace_id)
  WHERE s.ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - to_minutes(CAST(j.L AS BIGINT))
),
x AS (
  SELECT workspace_id, backend, C, H, rn, CASE WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END IS NULL OR isnan((r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END) THEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END < 0 THEN 0.0 WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END > 1 THEN 1.0 ELSE (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END END AS "current", CASE WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END IS NULL OR isnan((r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END) THEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END < 0 THEN 0.0 WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END > 1 THEN 1.0 ELSE (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END END AS "accX", CASE WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END IS NULL OR isnan((r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END) THEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END < 0 THEN 0.0 WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END > 1 THEN 1.0 ELSE (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END END AS "accY", CASE WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END IS NULL OR isnan((r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END) THEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END < 0 THEN 0.0 WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END > 1 THEN 1.0 ELSE (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END END AS "accZ", CASE WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END IS NULL OR isnan((r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END) THEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END < 0 THEN 0.0 WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END > 1 THEN 1.0 ELSE (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END END AS "tempA", CASE WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END IS NULL OR isnan((r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END) THEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END < 0 THEN 0.0 WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END > 1 THEN 1.0 ELSE (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END END AS "tempB"
  FROM r WHERE rn <= C + H
),
cells AS (
  SELECT workspace_id, backend, C, H, rn, channel, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM x UNPIVOT INCLUDE NULLS (v FOR channel IN ("current", "accX", "accY", "accZ", "tempA", "tempB"))
),
ctx AS (
  SELECT workspace_id, channel, any_value(backend) AS backend, any_value(C) AS C,
    avg(v) AS mu, arg_max(v, rn) FILTER (WHERE v IS NOT NULL) AS first_v, arg_min(v, rn) FILTER (WHERE v IS NOT NULL) AS last_v
  FROM cells WHERE rn > H GROUP BY workspace_id, channel
),
pairs AS (
  SELECT a.workspace_id, a.channel, a.v AS actual,
    CASE c.backend WHEN 'context_mean' THEN c.mu WHEN 'last_value' THEN c.last_v
         WHEN 'drift' THEN c.last_v + (a.H + 1 - a.rn) * (c.last_v - c.first_v) / (c.C - 1) END AS predicted
  FROM cells a JOIN ctx c USING (workspace_id, channel) WHERE a.rn <= a.H
)
SELECT workspace_id, channel,
  avg(abs(predicted - actual)) AS mae,
  sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse,
  avg(abs((actual - predicted) / (actual + 1e-8))) * 100 AS mape
FROM pairs GROUP BY workspace_id, channel
