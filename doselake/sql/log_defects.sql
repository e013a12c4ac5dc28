-- One row per log and defect.
SELECT file_path, defect, count(*) AS n_blocks, min(line_no) AS first_line_no
FROM misfit_blocks GROUP BY ALL
UNION ALL
SELECT file_path, 'short_folder', NULL, NULL FROM logs WHERE length(names[2]) < 8
UNION ALL
SELECT file_path, 'bad_name', NULL, NULL FROM logs WHERE kind = 'production' AND doser IS NULL
UNION ALL
SELECT file_path, 'bad_header', NULL, NULL FROM logs WHERE kind <> 'production' AND width IS NULL
