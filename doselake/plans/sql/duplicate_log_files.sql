WITH contents AS (
    SELECT file_path, kind, arrived_at, list(line_text ORDER BY line_no) AS content
    FROM logs JOIN landing_lines USING (file_path)
    GROUP BY ALL
    HAVING bool_or(line_text <> header)
)
SELECT
    file_path,
    first_value(file_path) OVER (PARTITION BY kind, content ORDER BY arrived_at, file_path)
        AS original_path,
    count(*) OVER (PARTITION BY kind, content) AS n_copies,
    len(content) AS n_lines
FROM contents
QUALIFY n_copies > 1
