-- The logs without a defect.
SELECT * FROM logs WHERE file_path NOT IN (SELECT file_path FROM log_defects)
