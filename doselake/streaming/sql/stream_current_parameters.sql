SELECT line_number, doser, component, parameter, new_value AS current_value, changed_at, changed_by
FROM setting_changes
QUALIFY step = max(step) OVER (PARTITION BY line_number, doser, component, parameter)
