-- Every time cell of the history tables that holds a valid time.
SELECT cell, try_strptime(trim(cell, ' '), [
    '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M:%S.%g'
]) AS instant
FROM (
    SELECT prod_seam_dt AS cell FROM seam_history
    UNION SELECT prod_doser_malf_dt FROM malfunction_history
    UNION SELECT prod_doser_config_dt FROM config_history
)
WHERE regexp_full_match(
    cell, ' *(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})? *'
) AND year(instant) BETWEEN 1970 AND 2099
