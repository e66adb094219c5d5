-- Runs of 60 consecutive scaled rows that stay inside one block (no gap above 60 seconds).
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
st AS (
  SELECT workspace_id, count(*) AS n,
    avg(CASE WHEN isnan("current") THEN NULL ELSE "current" END) AS mu_current, min(CASE WHEN isnan("current") THEN NULL ELSE "current" END) AS lo_current, max(CASE WHEN isnan("current") THEN NULL ELSE "current" END) AS hi_current, avg(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END) AS mu_accX, min(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END) AS lo_accX, max(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END) AS hi_accX, avg(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END) AS mu_accY, min(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END) AS lo_accY, max(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END) AS hi_accY, avg(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END) AS mu_accZ, min(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END) AS lo_accZ, max(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END) AS hi_accZ, avg(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END) AS mu_tempA, min(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END) AS lo_tempA, max(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END) AS hi_tempA, avg(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END) AS mu_tempB, min(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END) AS lo_tempB, max(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END) AS hi_tempB
  FROM s GROUP BY workspace_id
),
x AS (
  SELECT s.workspace_id, s.ts, s.seq,
    row_number() OVER (PARTITION BY s.workspace_id ORDER BY s.ts, s.seq) - 1 AS p,
    [(coalesce(CASE WHEN isnan(s."current") THEN NULL ELSE s."current" END, mu_current) - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END, (coalesce(CASE WHEN isnan(s."accX") THEN NULL ELSE s."accX" END, mu_accX) - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END, (coalesce(CASE WHEN isnan(s."accY") THEN NULL ELSE s."accY" END, mu_accY) - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END, (coalesce(CASE WHEN isnan(s."accZ") THEN NULL ELSE s."accZ" END, mu_accZ) - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END, (coalesce(CASE WHEN isnan(s."tempA") THEN NULL ELSE s."tempA" END, mu_tempA) - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END, (coalesce(CASE WHEN isnan(s."tempB") THEN NULL ELSE s."tempB" END, mu_tempB) - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END] AS row
  FROM s JOIN st USING (workspace_id) WHERE st.n >= 60
),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER o IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER o) > 60000000 THEN 1 ELSE 0 END AS start
  FROM x WINDOW o AS (PARTITION BY workspace_id ORDER BY p)
),
b AS (SELECT *, sum(start) OVER (PARTITION BY workspace_id ORDER BY p ROWS UNBOUNDED PRECEDING) - 1 AS block_no FROM g),
w AS (
  SELECT workspace_id, p, block_no,
    list(row) OVER f AS win, max(block_no) OVER f AS last_block
  FROM b WINDOW f AS (PARTITION BY workspace_id ORDER BY p ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING)
)
SELECT workspace_id, block_no, p AS seq_no, win[1:50] AS context, win[51:60] AS target
FROM w WHERE len(win) = 60 AND last_block = block_no
