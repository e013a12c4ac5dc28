WITH target AS (
    SELECT [cells[1], cells[2]] AS key, cells
    FROM (SELECT loaded_at, [*COLUMNS(* EXCLUDE (loaded_at))] AS cells FROM config_history)
    QUALIFY 1 = row_number() OVER (PARTITION BY key ORDER BY
        loaded_at DESC,
        cells[3] DESC, cells[4] DESC, cells[5] DESC, cells[6] DESC, cells[7] DESC,
        cells[8] DESC, cells[9] DESC, cells[10] DESC
    )
), source AS (
    SELECT [cells[1], cells[2]] AS key, cells
    FROM (SELECT file_path, line_no, position, nullable AS cells FROM yielded_rows)
    JOIN logs USING (file_path)
    WHERE kind = 'config'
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
    cells[1] AS prod_doser_line_number,
    cells[2] AS prod_doser_mesg_num,
    cells[3] AS prod_doser_config_dt,
    cells[4] AS prod_doser_number,
    cells[5] AS prod_doser_part,
    cells[6] AS prod_doser_paramt_type,
    cells[7] AS prod_doser_org_val,
    cells[8] AS prod_doser_mod_val,
    cells[9] AS prod_doser_user,
    cells[10] AS prod_doser_commt,
    action
FROM merged
