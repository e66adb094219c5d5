-- Distinct anomaly records detected within 90 days before the reporting instant.
SELECT DISTINCT ON (anomaly_id) * FROM anomaly_log
WHERE detected_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 90 DAY
