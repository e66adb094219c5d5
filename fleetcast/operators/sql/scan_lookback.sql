-- Readings of the trailing 720 hours before the reporting instant, rows unchanged.
SELECT * FROM readings WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
