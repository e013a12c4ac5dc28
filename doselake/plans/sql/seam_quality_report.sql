SELECT file_path, report_name, message, is_total
FROM report_lines
WHERE kind = 'production'
