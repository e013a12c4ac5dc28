SELECT
    line_number, doser, component, parameter,
    earlier.changed_at,
    later.changed_at AS reverted_at,
    earlier.old_value, earlier.new_value, earlier.changed_by,
    later.changed_by AS reverted_by
FROM setting_changes AS earlier
JOIN setting_changes AS later USING (line_number, doser, component, parameter)
WHERE later.step = earlier.step + 1
    AND later.changed_at <= earlier.changed_at + INTERVAL 24 HOURS
    AND earlier.meanings[1] <> earlier.meanings[2]
    AND earlier.meanings[1] = later.meanings[2]
