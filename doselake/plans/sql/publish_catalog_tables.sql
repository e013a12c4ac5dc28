WITH cells AS (
    SELECT 'doser_malfunction' AS table_name, * FROM malfunction_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL
    SELECT 'doser_config', * FROM config_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL
    SELECT 'production_seam', * FROM seam_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
), stored AS (
    SELECT
        table_name, make_timestamp(epoch_us(loaded_at))::DATE AS load_date, column_name,
        nullif(regexp_replace(cell, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS cell
    FROM cells
)
SELECT
    table_name, load_date, column_name,
    count(*) AS n_rows,
    count(cell) AS n_filled,
    coalesce(sum(length(cell)), 0)::BIGINT AS total_length,
    min(cell) AS min_value,
    max(cell) AS max_value
FROM stored
GROUP BY ALL
