-- Per machine: unweighted channel means of the backtest errors, accuracy and grade.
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
),
metrics AS (
  SELECT r.workspace_id, r.channel,
         avg(abs(p.p - r.x)) AS mae,
         sqrt(avg((p.p - r.x) * (p.p - r.x))) AS rmse,
         avg(abs((r.x - p.p) / (r.x + 1e-8))) * 100 AS mape
  FROM ranked r JOIN pred p USING (workspace_id, channel)
  WHERE r.rn <= 10
  GROUP BY ALL
),
agg AS (
  SELECT workspace_id, avg(mae) AS a, avg(rmse) AS r, avg(mape) AS m,
         count(*) FILTER (WHERE mae IS NOT NULL OR rmse IS NOT NULL OR mape IS NOT NULL) AS k
  FROM metrics GROUP BY ALL
)
SELECT workspace_id, round(a, 4) AS mean_mae, round(r, 4) AS mean_rmse, round(m, 2) AS mean_mape,
       greatest(0.0, 100 - m) AS accuracy,
       CASE WHEN round(greatest(0.0, 100 - m), 2) >= 95 THEN 'Excellent'
            WHEN round(greatest(0.0, 100 - m), 2) >= 90 THEN 'Good' ELSE 'Fair' END AS grade
FROM agg WHERE k > 0
