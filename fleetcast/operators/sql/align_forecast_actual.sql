-- Context-mean prediction and scaled actual per machine, step and channel of the backtest.
WITH s AS (
  SELECT DISTINCT ON (seq) workspace_id, ts, seq, "current", "accX", "accY", "accZ", "tempA", "tempB"
  FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
),
cells AS (
  SELECT workspace_id, ts, seq, channel, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM s UNPIVOT INCLUDE NULLS (v FOR channel IN ("current", "accX", "accY", "accZ", "tempA", "tempB"))
),
stats AS (
  SELECT workspace_id, channel, avg(v) AS mu, min(v) AS lo, max(v) AS hi, count(*) AS n
  FROM cells GROUP BY ALL
),
ranked AS (
  SELECT c.workspace_id, c.channel,
         row_number() OVER (PARTITION BY c.workspace_id, c.channel ORDER BY c.ts DESC, c.seq DESC) AS rn,
         (coalesce(c.v, st.mu) - st.lo) / CASE WHEN st.hi = st.lo THEN 1.0 ELSE st.hi - st.lo END AS x
  FROM cells c JOIN stats st USING (workspace_id, channel)
  WHERE st.n >= 60
),
pred AS (
  SELECT workspace_id, channel, avg(x) AS p FROM ranked WHERE rn BETWEEN 11 AND 60 GROUP BY ALL
)
SELECT r.workspace_id, CAST(11 - r.rn AS INTEGER) AS step, r.channel, p.p AS predicted, r.x AS actual
FROM ranked r JOIN pred p USING (workspace_id, channel)
WHERE r.rn <= 10
