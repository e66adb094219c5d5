-- One point per reading and non-null channel value.
WITH s AS (SELECT DISTINCT ON (seq) * FROM readings)
SELECT 'sensor_data' AS measurement, workspace_id, sensor_type, ts, seq, field, value
FROM s UNPIVOT (value FOR field IN ("current", "accX", "accY", "accZ", "tempA", "tempB"))
