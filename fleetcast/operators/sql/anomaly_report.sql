-- Anomalies of the last 90 days per machine and channel, with the newest one in full.
WITH kept AS (
  SELECT DISTINCT ON (anomaly_id) * FROM anomaly_log
  WHERE detected_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 90 DAY
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, channel ORDER BY detected_at DESC, anomaly_id DESC) AS n FROM kept
)
SELECT workspace_id, channel, count(*) AS anomalies,
  count(*) FILTER (WHERE lower(severity) = 'low') AS low,
  count(*) FILTER (WHERE lower(severity) = 'medium') AS medium,
  count(*) FILTER (WHERE lower(severity) = 'high') AS high,
  max(deviation_pct) FILTER (WHERE NOT isnan(deviation_pct)) AS worst_deviation_pct,
  max(detected_at) FILTER (WHERE n = 1) AS last_detected_at,
  max(actual) FILTER (WHERE n = 1) AS last_actual,
  max(predicted) FILTER (WHERE n = 1) AS last_predicted,
  max(severity) FILTER (WHERE n = 1) AS last_severity
FROM ranked GROUP BY workspace_id, channel
