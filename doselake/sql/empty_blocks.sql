-- The groups, programs and owned seams that count as empty.
SELECT file_path, line_no, position, 'group' AS block FROM group_blocks WHERE NOT is_filled
UNION ALL
SELECT file_path, line_no, position, 'program' FROM program_blocks WHERE NOT is_filled
UNION ALL
SELECT file_path, line_no, position, 'seam' FROM seam_blocks WHERE NOT is_filled
