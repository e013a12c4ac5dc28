SELECT
    nullif(stored[1], '') AS prod_doser_line_number,
    nullif(stored[2], '') AS prod_doser_malf_mesg_num,
    nullif(stored[3], '') AS prod_doser_malf_dt,
    nullif(stored[4], '') AS prod_doser_number,
    nullif(stored[5], '') AS prod_doser_malf_mesg_typ,
    nullif(stored[6], '') AS prod_doser_malf_mesg_txt,
    nullif(stored[7], '') AS prod_doser_malf_usr
FROM yielded_rows
WHERE kind = 'malfunction'
