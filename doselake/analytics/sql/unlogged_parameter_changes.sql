SELECT
    line_number, doser, component, parameter,
    earlier.changed_at AS previous_at,
    later.changed_at,
    earlier.new_value AS logged_value,
    later.old_value AS found_value
FROM setting_changes AS earlier
JOIN setting_changes AS later USING (line_number, doser, component, parameter)
WHERE later.step = earlier.step + 1
    AND later.meanings[1] <> earlier.meanings[2]
    AND (later.message_number = earlier.message_number) IS NOT TRUE
