-- Newest issue per machine as channel lists ordered by step, with horizon and step labels.
WITH dl AS (SELECT DISTINCT ON (workspace_id, issued_at, step, channel) * FROM forecast_log),
li AS (
  SELECT dl.* FROM dl JOIN (SELECT workspace_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL) m
  USING (workspace_id, issued_at)
),
ch AS (SELECT workspace_id, issued_at, channel, list(yhat_scaled ORDER BY step) AS v FROM li GROUP BY ALL),
hz AS (SELECT workspace_id, CAST(count(DISTINCT step) AS INTEGER) AS horizon FROM li GROUP BY ALL)
SELECT ch.workspace_id, any_value(ch.issued_at) AS issued_at, any_value(horizon) AS horizon,
       list_transform(range(1, any_value(horizon) + 1), lambda i: 'T+' || i) AS labels,
       map_from_entries(list(struct_pack(k := channel, v := v))) AS predictions
FROM ch JOIN hz USING (workspace_id) GROUP BY ch.workspace_id
