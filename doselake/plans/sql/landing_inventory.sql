WITH judged AS (
    SELECT *,
        CASE
            WHEN NOT has_log_depth THEN 'wrong_depth'
            WHEN is_hidden THEN 'hidden'
            WHEN kind IS NULL THEN 'no_kind'
            WHEN n_lines IS NULL THEN 'zero_bytes'
            ELSE 'log'
        END AS status
    FROM file_paths
    LEFT JOIN (SELECT file_path, count(*) AS n_lines FROM landing_lines GROUP BY ALL)
        USING (file_path)
)
SELECT
    file_path, status,
    coalesce(n_lines, 0) AS n_lines,
    CASE WHEN has_log_depth THEN names[1] END AS date_dir,
    CASE WHEN has_log_depth THEN names[2] END AS folder,
    CASE WHEN has_log_depth THEN names[3] END AS file_name,
    CASE status WHEN 'log' THEN kind END AS kind,
    CASE status WHEN 'log' THEN line_number END AS line_number,
    CASE status WHEN 'log' THEN doser END AS doser
FROM judged
