SELECT file_path, kind
FROM file_paths
WHERE has_log_depth AND NOT is_hidden AND kind IS NOT NULL
