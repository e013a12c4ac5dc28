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
    cells[10] AS prod_doser_commt
FROM yielded_rows
WHERE kind = 'config'
