WITH losses AS (
    SELECT file_path, line_no, 'tail' AS reason
    FROM data_lines WHERE line_text <> '' AND NOT ends_with(line_text, ';')
    UNION ALL
    SELECT file_path, line_no, 'partial_group'
    FROM data_lines WHERE list_max(cells[len(cells) // width * width + 1:]) > ''
    UNION ALL
    SELECT file_path, line_no, 'seam_of_empty_program'
    FROM labelled_blocks AS seam
    JOIN program_blocks AS program USING (file_path, line_no, program_slot)
    WHERE seam.is_filled AND NOT program.is_filled
    UNION ALL
    SELECT file_path, line_no, 'unowned_seam'
    FROM labelled_blocks WHERE is_filled AND program_slot IS NULL
    UNION ALL
    SELECT file_path, line_no, 'program_without_seam'
    FROM program_blocks
    ANTI JOIN (SELECT * FROM seam_blocks WHERE is_filled) USING (file_path, line_no, program_slot)
    WHERE is_filled
)
SELECT file_path, reason, count(*) AS n_lost, min(line_no) AS first_line_no
FROM losses
SEMI JOIN sound_logs USING (file_path)
GROUP BY ALL
