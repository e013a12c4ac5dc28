-- The files that are logs, with their header and, for flat ones, their group width.
SELECT
    file_path, arrived_at, names, kind, line_number, doser,
    line_text AS header,
    CASE
        WHEN kind <> 'production' AND NOT regexp_full_match(line_text, ';+')
        THEN len(string_split(rtrim(split_part(line_text, ';;', 1), ';'), ';'))::INTEGER
    END AS width
FROM file_paths
JOIN landing_lines USING (file_path)
WHERE line_no = 1 AND has_log_depth AND NOT is_hidden AND kind IS NOT NULL
