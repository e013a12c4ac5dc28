WITH RECURSIVE held AS (
    SELECT file_path, kind, line_number, line_text
    FROM data_lines SEMI JOIN sound_logs USING (file_path)
    WHERE regexp_matches(line_text, '[^; ]')
), links AS (
    SELECT DISTINCT a.file_path, b.file_path AS other
    FROM held AS a JOIN held AS b USING (kind, line_number, line_text)
    WHERE a.file_path <> b.file_path
), reach AS (
    SELECT file_path, other FROM links
    UNION
    SELECT reach.file_path, links.other FROM reach JOIN links ON links.file_path = reach.other
)
SELECT
    file_path,
    min(other) AS group_path,
    count(*) AS n_logs,
    (SELECT count(*) FROM links WHERE links.file_path = reach.file_path) AS n_neighbours
FROM reach
GROUP BY file_path
