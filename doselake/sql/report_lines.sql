-- The lines of the quality reports of the sound logs.
WITH totals AS (
    SELECT file_path, kind, count(*) FILTER (block <> 'seam') AS n_blank
    FROM sound_logs LEFT JOIN empty_blocks USING (file_path)
    GROUP BY ALL
), messages AS (
    SELECT file_path, n_blank, true AS is_total,
        CASE kind
            WHEN 'malfunction' THEN 'Number of Malfunction details missing:'
            WHEN 'config' THEN 'Number of Doser configuration details missing:'
            ELSE 'Number of Empty Programs:'
        END || chr(9) || n_blank AS message
    FROM totals WHERE n_blank > 0 OR kind = 'production'
    UNION ALL
    SELECT file_path, count(*), false, concat_ws(chr(9), 'Program Details:::',
        array_to_string(program, ';'), ':::---' || count(*), 'empty seams detected')
    FROM seam_blocks WHERE NOT is_filled
    GROUP BY file_path, program
)
SELECT messages.*, kind, concat_ws('_', names[1], names[2], names[3],
    CASE kind WHEN 'malfunction' THEN 'BALog' WHEN 'config' THEN 'DosLog' ELSE 'seamLog' END
) AS report_name
FROM messages
JOIN sound_logs USING (file_path)
