SELECT
    file_path,
    logs.kind,
    CASE
        WHEN sound.kind IS NOT NULL THEN 'loaded'
        WHEN logs.kind IS NOT NULL THEN 'refused'
        ELSE 'ignored'
    END AS outcome,
    (SELECT count(*) FROM yielded_rows WHERE file_path = sound.file_path) AS n_rows,
    (SELECT count(*) FROM empty_blocks WHERE file_path = sound.file_path) AS n_empty,
    file_path IN (SELECT file_path FROM report_lines) AS has_report,
    contains(file_path, '/') AS archived
FROM landing_files
LEFT JOIN logs USING (file_path)
LEFT JOIN sound_logs AS sound USING (file_path)
