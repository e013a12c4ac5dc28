SELECT file_path, doser
FROM file_paths
WHERE has_log_depth AND NOT is_hidden AND kind = 'production'
