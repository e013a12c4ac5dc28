SELECT file_path, line_no, position, kind, array_to_string(cells, ';') AS record FROM yielded_rows
