-- Display names of machine ids: each '-'-separated part with its first character upper-cased.
SELECT DISTINCT workspace_id,
  array_to_string(list_transform(string_split(workspace_id, '-'), lambda p: upper(p[1:1]) || p[2:]), ' ') AS display_name
FROM readings WHERE workspace_id IS NOT NULL AND workspace_id <> ''
