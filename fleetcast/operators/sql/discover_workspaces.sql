-- Distinct non-empty machine ids of the lookback with their distinct reading counts.
SELECT workspace_id, count(DISTINCT seq) AS rows FROM readings
WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' AND workspace_id IS NOT NULL AND workspace_id <> ''
GROUP BY workspace_id ORDER BY workspace_id
