-- What the path of each waiting file says.
SELECT
    file_path,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    string_split(file_path, '/') AS names,
    len(names) = 3 AS has_log_depth,
    regexp_matches(file_path, '(^|/)[_.]') AS is_hidden,
    CASE
        WHEN contains(file_path, 'BALogFile') THEN 'malfunction'
        WHEN contains(file_path, 'DosKonfigLog') THEN 'config'
        WHEN contains(file_path, 'MasterPrgLog') THEN 'production'
    END AS kind,
    CASE WHEN length(names[2]) >= 8 THEN names[2][5:8] END AS line_number,
    CASE
        WHEN kind = 'production' AND instr(names[3], '.') > 12
        THEN substr(split_part(names[3], '.', 1), 13)
    END AS doser
FROM landing_files
