SELECT
    file_path, line_no, position, defect,
    len(block)::INTEGER AS n_cells,
    array_to_string(block, ';') AS cells
FROM misfit_blocks
