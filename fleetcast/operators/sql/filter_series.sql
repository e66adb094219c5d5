-- Readings of one machine by exact id.
SELECT * FROM readings WHERE workspace_id = 'hydro-press-a1'
