SELECT file_path, line_no, line_text
FROM landing_lines
JOIN file_paths USING (file_path)
WHERE has_log_depth AND NOT is_hidden
