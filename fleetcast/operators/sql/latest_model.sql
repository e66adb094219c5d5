-- Newest registered model per machine with its shape and number of versions.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY version DESC, backend ASC, trained_rows ASC) AS _r
    FROM models) WHERE _r = 1
),
v AS (SELECT workspace_id, count(DISTINCT version) AS versions FROM models GROUP BY ALL)
SELECT workspace_id, version, backend, config.context_length AS context_length,
       config.prediction_length AS prediction_length, versions
FROM newest JOIN v USING (workspace_id)
