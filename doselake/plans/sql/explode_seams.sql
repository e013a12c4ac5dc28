SELECT
    file_path, line_no, program_slot, seam_slot,
    array_to_string(program, ';') AS program_cells,
    coalesce(array_to_string(block, ';'), '') AS seam_cells
FROM seam_blocks
