-- The distinct rows of the seam table, typed, each with how often it is stored.
SELECT
    counted.*,
    prod_line_number AS line_number,
    prod_doser_id AS doser,
    prod_seam_progm_num AS program,
    prod_seam_num AS seam,
    [prod_seam_progm_num, prod_seam_progm_sp_vol, prod_seam_progm_act_vol, prod_seam_progm_stat,
        prod_seam_dt] AS run_cells,
    instant AS run_time,
    instant::DATE AS run_date,
    list_transform([prod_seam_progm_stat, prod_seam_stat], lambda c: nullif(translate(
        trim(c, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')) AS codes,
    codes[1] AS program_status,
    codes[2] AS seam_status,
    [prod_seam_progm_sp_vol, prod_seam_progm_act_vol, prod_seam_sp_vol, prod_seam_act_vol,
        prod_seam_presu_max_sp, prod_seam_presu_max_act, prod_seam_presu_min_sp,
        prod_seam_presu_min_act] AS figures,
    list_transform(figures, lambda c: TRY_CAST(replace(regexp_extract(
        c, '^ *(-?\d{1,9}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(12, 3))) AS numbers,
    numbers[1] AS program_set_volume,
    numbers[2] AS program_actual_volume,
    numbers[3] AS set_volume,
    numbers[4] AS actual_volume,
    numbers[5] AS upper_limit,
    numbers[6] AS peak_pressure,
    numbers[7] AS lower_limit,
    numbers[8] AS lowest_pressure,
    CASE WHEN set_volume > 0 THEN (actual_volume * 1000) / (set_volume * 1000) END AS ratio
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n_copies FROM seam_history GROUP BY ALL) AS counted
LEFT JOIN time_cells ON cell = prod_seam_dt
