WITH target AS (
    SELECT [cells[1], cells[2], cells[3], cells[7], cells[8]] AS key, cells
    FROM (SELECT loaded_at, [*COLUMNS(* EXCLUDE (loaded_at))] AS cells FROM seam_history)
    QUALIFY 1 = row_number() OVER (PARTITION BY key ORDER BY
        loaded_at DESC,
        cells[4] DESC, cells[5] DESC, cells[6] DESC, cells[9] DESC, cells[10] DESC,
        cells[11] DESC, cells[12] DESC, cells[13] DESC, cells[14] DESC, cells[15] DESC
    )
), source AS (
    SELECT [cells[1], cells[2], cells[3], cells[7], cells[8]] AS key, cells
    FROM (SELECT file_path, line_no, position, nullable AS cells FROM yielded_rows)
    JOIN logs USING (file_path)
    WHERE kind = 'production'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY key ORDER BY arrived_at DESC, file_path DESC, line_no DESC, position DESC
    )
), merged AS (
    SELECT
        coalesce(source.cells, target.cells) AS cells,
        CASE
            WHEN source.cells IS NULL THEN 'kept'
            WHEN target.cells IS NULL THEN 'inserted'
            WHEN source.cells IS NOT DISTINCT FROM target.cells THEN 'unchanged'
            ELSE 'updated'
        END AS action
    FROM target FULL JOIN source USING (key)
    WHERE list_count(key) = len(key)
)
SELECT
    cells[1] AS prod_line_number,
    cells[2] AS prod_doser_id,
    cells[3] AS prod_seam_progm_num,
    cells[4] AS prod_seam_progm_sp_vol,
    cells[5] AS prod_seam_progm_act_vol,
    cells[6] AS prod_seam_progm_stat,
    cells[7] AS prod_seam_dt,
    cells[8] AS prod_seam_num,
    cells[9] AS prod_seam_stat,
    cells[10] AS prod_seam_sp_vol,
    cells[11] AS prod_seam_act_vol,
    cells[12] AS prod_seam_presu_max_sp,
    cells[13] AS prod_seam_presu_max_act,
    cells[14] AS prod_seam_presu_min_sp,
    cells[15] AS prod_seam_presu_min_act,
    action
FROM merged
