-- Anomaly records for flagged channels of each machine's newest issue.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
iss AS (SELECT DISTINCT workspace_id, issued_at FROM li),
b AS (SELECT workspace_id, config.context_length AS C, list_filter(scaler, lambda e: e.channel = 'current')[1].lo AS lo_current, list_filter(scaler, lambda e: e.channel = 'current')[1].hi AS hi_current,
    list_filter(scaler, lambda e: e.channel = 'accX')[1].lo AS lo_accX, list_filter(scaler, lambda e: e.channel = 'accX')[1].hi AS hi_accX,
    list_filter(scaler, lambda e: e.channel = 'accY')[1].lo AS lo_accY, list_filter(scaler, lambda e: e.channel = 'accY')[1].hi AS hi_accY,
    list_filter(scaler, lambda e: e.channel = 'accZ')[1].lo AS lo_accZ, list_filter(scaler, lambda e: e.channel = 'accZ')[1].hi AS hi_accZ,
    list_filter(scaler, lambda e: e.channel = 'tempA')[1].lo AS lo_tempA, list_filter(scaler, lambda e: e.channel = 'tempA')[1].hi AS hi_tempA,
    list_filter(scaler, lambda e: e.channel = 'tempB')[1].lo AS lo_tempB, list_filter(scaler, lambda e: e.channel = 'tempB')[1].hi AS hi_tempB FROM newest),
rd AS (
  SELECT DISTINCT ON (seq) r.* FROM readings r JOIN iss USING (workspace_id)
  WHERE r.ts < iss.issued_at AND r.workspace_id <> ''
),
r AS (
  SELECT rd.*, b.* EXCLUDE (workspace_id),
         row_number() OVER (PARTITION BY rd.workspace_id ORDER BY rd.ts DESC, rd.seq DESC) AS rn
  FROM rd JOIN b USING (workspace_id)
),
ctx AS (
  SELECT workspace_id, CASE WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END IS NULL OR isnan((r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END) THEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END < 0 THEN 0.0 WHEN (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END > 1 THEN 1.0 ELSE (r."current" - lo_current) / CASE WHEN hi_current = lo_current THEN 1.0 ELSE hi_current - lo_current END END AS "current", CASE WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END IS NULL OR isnan((r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END) THEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END < 0 THEN 0.0 WHEN (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END > 1 THEN 1.0 ELSE (r."accX" - lo_accX) / CASE WHEN hi_accX = lo_accX THEN 1.0 ELSE hi_accX - lo_accX END END AS "accX", CASE WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END IS NULL OR isnan((r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END) THEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END < 0 THEN 0.0 WHEN (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END > 1 THEN 1.0 ELSE (r."accY" - lo_accY) / CASE WHEN hi_accY = lo_accY THEN 1.0 ELSE hi_accY - lo_accY END END AS "accY", CASE WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END IS NULL OR isnan((r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END) THEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END < 0 THEN 0.0 WHEN (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END > 1 THEN 1.0 ELSE (r."accZ" - lo_accZ) / CASE WHEN hi_accZ = lo_accZ THEN 1.0 ELSE hi_accZ - lo_accZ END END AS "accZ", CASE WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END IS NULL OR isnan((r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END) THEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END < 0 THEN 0.0 WHEN (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END > 1 THEN 1.0 ELSE (r."tempA" - lo_tempA) / CASE WHEN hi_tempA = lo_tempA THEN 1.0 ELSE hi_tempA - lo_tempA END END AS "tempA", CASE WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END IS NULL OR isnan((r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END) THEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END < 0 THEN 0.0 WHEN (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END > 1 THEN 1.0 ELSE (r."tempB" - lo_tempB) / CASE WHEN hi_tempB = lo_tempB THEN 1.0 ELSE hi_tempB - lo_tempB END END AS "tempB"
  FROM r WHERE rn <= C AND workspace_id IN (SELECT workspace_id FROM r GROUP BY workspace_id HAVING max(rn) >= any_value(C))
),
cm AS (
  SELECT workspace_id, channel, avg(CASE WHEN isnan(v) THEN NULL ELSE v END) AS mu
  FROM ctx UNPIVOT INCLUDE NULLS (v FOR channel IN ("current", "accX", "accY", "accZ", "tempA", "tempB")) GROUP BY ALL
),
terms AS (
  SELECT li.workspace_id, li.issued_at, li.step,
         least(1.0, abs(CASE WHEN isnan(li.yhat_scaled) THEN NULL ELSE li.yhat_scaled END - cm.mu)) AS term
  FROM li JOIN cm USING (workspace_id, channel)
),
steps AS (SELECT workspace_id, issued_at, step, max(term) AS score FROM terms GROUP BY ALL),
sev AS (
  SELECT workspace_id, any_value(issued_at) AS issued_at, list(score ORDER BY step) AS scores, max(score) AS max_score,
    CASE WHEN max(score) > 0.8 THEN 'High' WHEN max(score) >= 0.5 THEN 'Medium'
         WHEN max(score) IS NOT NULL THEN 'Low' END AS level
  FROM steps GROUP BY workspace_id
),
fl AS (
  SELECT workspace_id, issued_at, channel FROM (
    SELECT workspace_id, any_value(issued_at) AS issued_at, channel, count(*) AS steps,
           count(*) FILTER (WHERE yhat_scaled < 0 OR (yhat_scaled > 1 AND NOT isnan(yhat_scaled))) AS out_steps
    FROM li GROUP BY workspace_id, channel) WHERE out_steps >= 0.3 * steps
),
last_reading AS (
  SELECT * FROM (SELECT rd.*, row_number() OVER (PARTITION BY workspace_id ORDER BY ts DESC, seq DESC) AS q FROM rd)
  WHERE q = 1
),
act AS (SELECT workspace_id, channel, v AS actual
        FROM (SELECT workspace_id, "current", "accX", "accY", "accZ", "tempA", "tempB" FROM last_reading) UNPIVOT INCLUDE NULLS (v FOR channel IN ("current", "accX", "accY", "accZ", "tempA", "tempB"))),
atv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, version ORDER BY backend ASC, trained_rows ASC) AS _q
    FROM models) WHERE _q = 1
),
j AS (
  SELECT li.*, coalesce(atv.scaler, newest.scaler) AS sc
  FROM li LEFT JOIN atv ON atv.workspace_id = li.workspace_id AND atv.version = li.model_version
          LEFT JOIN newest ON newest.workspace_id = li.workspace_id
),
y AS (SELECT workspace_id, channel, step, list_filter(sc, lambda s: s.channel = j.channel)[1] AS bb, yhat_scaled FROM j),
pr AS (SELECT workspace_id, channel,
              arg_max(bb.lo + yhat_scaled * CASE WHEN bb.hi = bb.lo THEN 1.0 ELSE bb.hi - bb.lo END, step) AS predicted
       FROM y GROUP BY ALL)
SELECT fl.workspace_id, fl.issued_at AS detected_at, fl.channel, act.actual, pr.predicted,
       abs(act.actual - pr.predicted) AS deviation,
       CASE WHEN pr.predicted <> 0 THEN abs(act.actual - pr.predicted) / abs(pr.predicted) * 100 END AS deviation_pct,
       sev.level AS severity
FROM fl LEFT JOIN act USING (workspace_id, channel) LEFT JOIN pr USING (workspace_id, channel)
        LEFT JOIN sev USING (workspace_id)
