SELECT file_path, names[1] AS date_dir, names[2] AS folder, names[3] AS file_name, line_number
FROM file_paths
WHERE has_log_depth
