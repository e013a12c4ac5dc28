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
    cells[15] AS prod_seam_presu_min_act
FROM yielded_rows
WHERE kind = 'production'
