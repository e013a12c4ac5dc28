-- The distinct rows of the config table, typed and numbered in time order.
-- Two values mean the same if their `meanings` are equal: the number, or else the code.
SELECT
    prod_doser_line_number AS line_number,
    prod_doser_number AS doser,
    prod_doser_mesg_num AS message_number,
    instant AS changed_at,
    prod_doser_part AS component,
    prod_doser_paramt_type AS parameter,
    prod_doser_org_val AS old_value,
    prod_doser_mod_val AS new_value,
    prod_doser_user AS changed_by,
    codes[3] AS user_name,
    [coalesce(numbers[1]::VARCHAR, codes[1]), coalesce(numbers[2]::VARCHAR, codes[2])] AS meanings,
    row_number() OVER (ORDER BY
        instant, numbers[3] NULLS FIRST,
        prod_doser_mesg_num NULLS FIRST, prod_doser_config_dt NULLS FIRST,
        prod_doser_number NULLS FIRST, prod_doser_part NULLS FIRST,
        prod_doser_paramt_type NULLS FIRST, prod_doser_org_val NULLS FIRST,
        prod_doser_mod_val NULLS FIRST, prod_doser_user NULLS FIRST, prod_doser_commt NULLS FIRST
    ) AS time_order
FROM (
    SELECT DISTINCT
        * EXCLUDE (loaded_at),
        list_transform(
            [prod_doser_org_val, prod_doser_mod_val, prod_doser_user],
            lambda c: nullif(translate(
                trim(c, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
        ) AS codes,
        list_transform(
            [prod_doser_org_val, prod_doser_mod_val, prod_doser_mesg_num],
            lambda c: TRY_CAST(replace(regexp_extract(
                c, '^ *(-?\d{1,9}([.,]\d{1,3})?) *$', 1), ',', '.') AS DECIMAL(12, 3))
        ) AS numbers
    FROM config_history
)
LEFT JOIN time_cells ON cell = prod_doser_config_dt
