WITH line_counts AS (
    SELECT
        file_path, kind, width,
        count(*) FILTER (line_no > 1 AND line_text = header) AS n_repeated_headers,
        count(*) FILTER (line_text <> header) AS n_data_lines
    FROM logs JOIN landing_lines USING (file_path)
    WHERE width IS NOT NULL
    GROUP BY ALL
)
SELECT
    line_counts.*,
    count(is_filled) AS n_groups,
    count(*) FILTER (NOT is_filled) AS n_empty,
    count(*) FILTER (is_filled) AS n_filled
FROM line_counts
LEFT JOIN group_blocks USING (file_path)
GROUP BY ALL
