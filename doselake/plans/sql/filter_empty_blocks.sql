SELECT file_path, line_no, position, block FROM empty_blocks
