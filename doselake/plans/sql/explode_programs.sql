SELECT file_path, line_no, program_slot, coalesce(array_to_string(block, ';'), '') AS program_cells
FROM program_blocks
