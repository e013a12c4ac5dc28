WITH known AS (
    SELECT 'malfunction_history' AS table_name, column_name FROM (DESCRIBE malfunction_history)
    UNION ALL SELECT 'config_history', column_name FROM (DESCRIBE config_history)
    UNION ALL SELECT 'seam_history', column_name FROM (DESCRIBE seam_history)
), every_cell AS (
    SELECT 'malfunction_history' AS table_name, * FROM malfunction_history
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL
    SELECT 'config_history', * FROM config_history
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL
    SELECT 'seam_history', * FROM seam_history
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
)
SELECT
    table_name, column_name,
    count(loaded_at) AS n_rows,
    count(loaded_at) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    count(*) FILTER (regexp_full_match(cell, ' *-?\d{1,9}([.,]\d{1,3})? *')) AS n_numbers,
    count(instant) AS n_times,
    max(length(cell))::INTEGER AS max_length
FROM known
LEFT JOIN every_cell USING (table_name, column_name)
LEFT JOIN time_cells USING (cell)
WHERE column_name <> 'loaded_at'
GROUP BY ALL
