-- Stored values per (machine, sensor type, field) over the last hour.
WITH s AS (SELECT DISTINCT ON (seq) * FROM readings WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 MINUTE AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'),
cells AS (SELECT workspace_id, sensor_type, field, v FROM s UNPIVOT INCLUDE NULLS (v FOR field IN ("current", "accX", "accY", "accZ", "tempA", "tempB")))
SELECT workspace_id, sensor_type, field, count(v) AS points FROM cells GROUP BY ALL HAVING count(v) > 0
