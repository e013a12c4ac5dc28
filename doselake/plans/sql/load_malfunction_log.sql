SELECT
    cells[1] AS prod_doser_line_number,
    cells[2] AS prod_doser_malf_mesg_num,
    cells[3] AS prod_doser_malf_dt,
    cells[4] AS prod_doser_number,
    cells[5] AS prod_doser_malf_mesg_typ,
    cells[6] AS prod_doser_malf_mesg_txt,
    cells[7] AS prod_doser_malf_usr
FROM yielded_rows
WHERE kind = 'malfunction'
