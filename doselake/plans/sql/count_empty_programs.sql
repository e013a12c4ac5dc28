SELECT
    file_path,
    (SELECT count(*) FROM data_lines WHERE file_path = l.file_path) AS n_data_lines,
    (SELECT count(*) FROM program_blocks WHERE file_path = l.file_path) AS n_programs,
    (SELECT count(*) FROM program_blocks WHERE file_path = l.file_path AND NOT is_filled)
        AS n_empty_programs,
    (SELECT count(*) FROM seam_blocks WHERE file_path = l.file_path) AS n_seams,
    (SELECT count(*) FROM seam_blocks WHERE file_path = l.file_path AND NOT is_filled)
        AS n_empty_seams,
    (SELECT count(*) FROM seam_blocks WHERE file_path = l.file_path AND is_filled)
        AS n_filled_seams
FROM logs AS l
WHERE kind = 'production'
