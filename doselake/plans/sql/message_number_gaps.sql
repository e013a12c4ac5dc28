WITH seen AS (
    SELECT DISTINCT kind, left(line, 4) AS line_number, trim(cell, ' ')::BIGINT AS number
    FROM (
        SELECT 'malfunction', prod_doser_line_number, prod_doser_malf_mesg_num
        FROM malfunction_history
        UNION ALL
        SELECT 'config', prod_doser_line_number, prod_doser_mesg_num FROM config_history
    ) AS cells (kind, line, cell)
    WHERE regexp_full_match(cell, ' *\d{1,18} *')
)
SELECT
    kind, line_number,
    lag(number) OVER (PARTITION BY kind, line_number ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    number - first_missing AS n_missing
FROM seen
QUALIFY n_missing > 0
