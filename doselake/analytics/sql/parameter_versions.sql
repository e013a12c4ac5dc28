SELECT
    line_number, doser, component, parameter,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    row_number() OVER in_order AS version,
    new_value, changed_by,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM setting_changes
    QUALIFY step = max(step)
        OVER (PARTITION BY line_number, doser, component, parameter, changed_at)
)
WINDOW in_order AS (PARTITION BY line_number, doser, component, parameter ORDER BY step)
