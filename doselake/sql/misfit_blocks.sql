-- The filled blocks that do not fit their table.
SELECT file_path, line_no, position, 'bad_width' AS defect, block
FROM group_blocks
WHERE is_filled AND width <> CASE kind WHEN 'malfunction' THEN 7 ELSE 10 END
UNION ALL
SELECT file_path, line_no, position, 'cut_seam', block
FROM seam_blocks
WHERE is_filled AND len(block) < 8
