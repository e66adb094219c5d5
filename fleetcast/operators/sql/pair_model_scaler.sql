-- Newest model directory and newest scaler of each machine that has both.
WITH f AS (
  SELECT path, modification_time,
    regexp_extract(path, '^/registry/models/(model_[^/]*)/', 1) AS mdir,
    regexp_extract(path, '^/registry/models/model_[^/]*/(.*)$', 1) AS file,
    regexp_extract(path, '^/registry/scalers/(scaler_[^/]*_[0-9]{8}_[0-9]{6})\.pkl$', 1) AS sname
  FROM model_files
),
t AS (
  SELECT path, modification_time, file,
    CASE WHEN mdir <> '' THEN 'model' WHEN sname <> '' THEN 'scaler' END AS kind,
    CASE WHEN mdir <> '' THEN mdir ELSE sname END AS name
  FROM f WHERE mdir <> '' OR sname <> ''
),
r AS (
  SELECT *, CASE WHEN kind = 'model' THEN name[7:] ELSE name[8:] END AS rest FROM t
),
v AS (
  SELECT *,
    CASE WHEN regexp_extract(rest, '^(.*)_([0-9]{8}_[0-9]{6})$', 2) <> ''
         THEN try_strptime(regexp_extract(rest, '^(.*)_([0-9]{8}_[0-9]{6})$', 2), '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC'
    END AS version
  FROM r
),
p AS (
  SELECT path, modification_time, file, kind, name, version,
    CASE WHEN version IS NOT NULL THEN regexp_extract(rest, '^(.*)_([0-9]{8}_[0-9]{6})$', 1) ELSE rest END AS workspace_id
  FROM v WHERE kind = 'model' OR version IS NOT NULL
),
d AS (SELECT workspace_id, name, any_value(version) AS version, bool_or(file = 'weights.bin') AS has_weights
      FROM p WHERE kind = 'model' GROUP BY workspace_id, name),
md AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id
                      ORDER BY version DESC NULLS LAST, name DESC) AS r FROM d) WHERE r = 1),
s AS (SELECT DISTINCT workspace_id, name, version FROM p WHERE kind = 'scaler'),
ms AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id
                      ORDER BY version DESC, name DESC) AS r FROM s) WHERE r = 1)
SELECT md.workspace_id, md.name AS model_name, md.version AS model_version,
       ms.name AS scaler_name, ms.version AS scaler_version, md.has_weights
FROM md JOIN ms USING (workspace_id)
