SELECT * FROM {{newest_versions}}
