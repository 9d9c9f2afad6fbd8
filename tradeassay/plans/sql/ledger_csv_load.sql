SELECT * EXCLUDE (line_id, received_at) FROM {{newest_versions}}
