SELECT file_path, line_no, unnest(range(len(cells)))::INTEGER AS position, unnest(cells) AS cell
FROM data_lines
