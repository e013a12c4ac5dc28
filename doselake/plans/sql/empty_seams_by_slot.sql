SELECT
    line_number, doser, program[1] AS program, seam_slot,
    count(*) AS n_slots,
    count(*) FILTER (NOT is_filled) AS n_empty,
    count(DISTINCT file_path) FILTER (NOT is_filled) AS n_logs,
    NOT bool_or(is_filled) AS never_filled
FROM seam_blocks
SEMI JOIN sound_logs USING (file_path)
GROUP BY ALL
HAVING n_empty > 0
