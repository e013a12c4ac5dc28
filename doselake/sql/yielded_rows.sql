-- The table rows of the sound logs as lists of cells: unchanged, and as the tables store them.
SELECT
    *,
    list_transform(cells, lambda c: regexp_replace(c, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS stored,
    list_transform(cells, lambda c: nullif(c, '')) AS nullable
FROM (
    SELECT kind, file_path, line_no, position, [line_number || block[1]] || block[2:] AS cells
    FROM group_blocks WHERE is_filled
    UNION ALL
    SELECT 'production', file_path, line_no, position, [line_number, doser] || program || block
    FROM seam_blocks WHERE is_filled
)
SEMI JOIN sound_logs USING (file_path)
