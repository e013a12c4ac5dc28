SELECT file_path, array_to_string(program, ';') AS program_cells, count(*) AS n_empty_seams
FROM seam_blocks
WHERE NOT is_filled
GROUP BY file_path, program
