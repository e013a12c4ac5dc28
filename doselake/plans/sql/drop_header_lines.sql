SELECT file_path, line_no, line_text FROM data_lines
