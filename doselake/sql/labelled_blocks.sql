-- The cells of each production data line at each program and seam label.
SELECT
    file_path, line_number, doser, line_no, position, label, program_slot, seam_slot,
    cells[position + 1 : position + CASE label WHEN 'Program number' THEN 5 ELSE 8 END] AS block,
    coalesce(list_max(block) > '', false) AS is_filled
FROM data_lines
JOIN header_labels USING (file_path)
