-- Accepted messages as typed readings stamped with their arrival time.
WITH m AS (SELECT * FROM messages WHERE topic = 'plant/telemetry'),
j AS (
  SELECT *, json_valid(value)
         AND NOT regexp_matches(value, '(^|[\[:,])\s*[-+]?(NaN|Infinity)\s*($|[,\]}])') AS ok,
         CASE WHEN json_valid(value) THEN json_type(value) END AS kind
  FROM m
),
c AS (
  SELECT j.*, CASE WHEN ok AND kind = 'OBJECT' THEN CASE json_type(value, '$.current') WHEN 'BOOLEAN' THEN CASE json_extract_string(value, '$.current') WHEN 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.current')) AS DOUBLE) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE TRY_CAST(json_extract_string(value, '$.current') AS DOUBLE) END END AS "v_current", CASE WHEN ok AND kind = 'OBJECT' THEN json_type(value, '$.current') END AS "t_current",
         CASE WHEN ok AND kind = 'OBJECT' THEN CASE json_type(value, '$.accX') WHEN 'BOOLEAN' THEN CASE json_extract_string(value, '$.accX') WHEN 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.accX')) AS DOUBLE) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE TRY_CAST(json_extract_string(value, '$.accX') AS DOUBLE) END END AS "v_accX", CASE WHEN ok AND kind = 'OBJECT' THEN json_type(value, '$.accX') END AS "t_accX",
         CASE WHEN ok AND kind = 'OBJECT' THEN CASE json_type(value, '$.accY') WHEN 'BOOLEAN' THEN CASE json_extract_string(value, '$.accY') WHEN 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.accY')) AS DOUBLE) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE TRY_CAST(json_extract_string(value, '$.accY') AS DOUBLE) END END AS "v_accY", CASE WHEN ok AND kind = 'OBJECT' THEN json_type(value, '$.accY') END AS "t_accY",
         CASE WHEN ok AND kind = 'OBJECT' THEN CASE json_type(value, '$.accZ') WHEN 'BOOLEAN' THEN CASE json_extract_string(value, '$.accZ') WHEN 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.accZ')) AS DOUBLE) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE TRY_CAST(json_extract_string(value, '$.accZ') AS DOUBLE) END END AS "v_accZ", CASE WHEN ok AND kind = 'OBJECT' THEN json_type(value, '$.accZ') END AS "t_accZ",
         CASE WHEN ok AND kind = 'OBJECT' THEN CASE json_type(value, '$.tempA') WHEN 'BOOLEAN' THEN CASE json_extract_string(value, '$.tempA') WHEN 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.tempA')) AS DOUBLE) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE TRY_CAST(json_extract_string(value, '$.tempA') AS DOUBLE) END END AS "v_tempA", CASE WHEN ok AND kind = 'OBJECT' THEN json_type(value, '$.tempA') END AS "t_tempA",
         CASE WHEN ok AND kind = 'OBJECT' THEN CASE json_type(value, '$.tempB') WHEN 'BOOLEAN' THEN CASE json_extract_string(value, '$.tempB') WHEN 'true' THEN 1.0 ELSE 0.0 END WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(value, '$.tempB')) AS DOUBLE) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE TRY_CAST(json_extract_string(value, '$.tempB') AS DOUBLE) END END AS "v_tempB", CASE WHEN ok AND kind = 'OBJECT' THEN json_type(value, '$.tempB') END AS "t_tempB"
  FROM j
),
d AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'bad_json' WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN ("t_current" IS NOT NULL AND "v_current" IS NULL) OR ("t_accX" IS NOT NULL AND "v_accX" IS NULL) OR ("t_accY" IS NOT NULL AND "v_accY" IS NULL) OR ("t_accZ" IS NOT NULL AND "v_accZ" IS NULL) OR ("t_tempA" IS NOT NULL AND "v_tempA" IS NULL) OR ("t_tempB" IS NOT NULL AND "v_tempB" IS NULL) THEN 'bad_value' END AS reason
  FROM c
)
SELECT CASE WHEN json_type(value, '$.workspace_id') IS NULL THEN 'unknown' ELSE json_extract_string(value, '$.workspace_id') END AS workspace_id, CASE WHEN json_type(value, '$.sensor_type') IS NULL THEN 'unknown' ELSE json_extract_string(value, '$.sensor_type') END AS sensor_type, ingest_ts AS ts, seq, coalesce("v_current", 0.0) AS "current", coalesce("v_accX", 0.0) AS "accX", coalesce("v_accY", 0.0) AS "accY", coalesce("v_accZ", 0.0) AS "accZ", coalesce("v_tempA", 0.0) AS "tempA", coalesce("v_tempB", 0.0) AS "tempB"
FROM d WHERE reason IS NULL
