-- The distinct rows of the malfunction table, typed and numbered in time order.
SELECT
    n_copies,
    prod_doser_line_number AS line_number,
    prod_doser_number AS doser,
    prod_doser_malf_mesg_num AS message_number,
    instant AS logged_at,
    prod_doser_malf_mesg_txt AS text,
    list_transform(
        [prod_doser_malf_mesg_typ, prod_doser_malf_mesg_txt, prod_doser_malf_usr],
        lambda c: nullif(translate(
            trim(c, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
    ) AS codes,
    codes[1] AS type,
    codes[2] AS message,
    codes[3] AS user_name,
    row_number() OVER (ORDER BY
        instant,
        TRY_CAST(replace(regexp_extract(prod_doser_malf_mesg_num,
            '^ *(-?\d{1,9}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(12, 3)) NULLS FIRST,
        prod_doser_malf_mesg_num NULLS FIRST, prod_doser_malf_dt NULLS FIRST,
        prod_doser_number NULLS FIRST, prod_doser_malf_mesg_typ NULLS FIRST,
        prod_doser_malf_mesg_txt NULLS FIRST, prod_doser_malf_usr NULLS FIRST
    ) AS time_order
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n_copies FROM malfunction_history GROUP BY ALL)
LEFT JOIN time_cells ON cell = prod_doser_malf_dt
