SELECT file_path, line_no, position, array_to_string(block, ';') AS cells FROM group_blocks
