SELECT file_path, report_name, n_blank AS n_missing, message
FROM report_lines
WHERE kind <> 'production'
