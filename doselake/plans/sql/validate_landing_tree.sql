SELECT file_path, kind, defect, n_blocks, first_line_no
FROM log_defects
JOIN logs USING (file_path)
