-- Series rows with null or NaN channel values replaced by the machine's channel mean.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
m AS (
  SELECT workspace_id,
    avg(CASE WHEN isnan("current") THEN NULL ELSE "current" END) AS m_current,
    avg(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END) AS m_accX,
    avg(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END) AS m_accY,
    avg(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END) AS m_accZ,
    avg(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END) AS m_tempA,
    avg(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END) AS m_tempB
  FROM s GROUP BY workspace_id
)
SELECT s.workspace_id, s.ts, s.seq,
  coalesce(CASE WHEN isnan("current") THEN NULL ELSE "current" END, m_current) AS "current",
  coalesce(CASE WHEN isnan("accX") THEN NULL ELSE "accX" END, m_accX) AS "accX",
  coalesce(CASE WHEN isnan("accY") THEN NULL ELSE "accY" END, m_accY) AS "accY",
  coalesce(CASE WHEN isnan("accZ") THEN NULL ELSE "accZ" END, m_accZ) AS "accZ",
  coalesce(CASE WHEN isnan("tempA") THEN NULL ELSE "tempA" END, m_tempA) AS "tempA",
  coalesce(CASE WHEN isnan("tempB") THEN NULL ELSE "tempB" END, m_tempB) AS "tempB"
FROM s JOIN m USING (workspace_id)
