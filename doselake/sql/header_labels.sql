-- The program and seam labels of production headers. A seam without an owner has no slots.
WITH every_label AS (
    SELECT file_path, unnest(texts) AS label, unnest(range(len(texts)))::INTEGER AS position,
        len(texts) AS n_labels
    FROM (
        SELECT file_path, string_split(rtrim(header, ';'), ';') AS texts
        FROM logs WHERE kind = 'production'
    )
), counted AS (
    SELECT *, count(*) FILTER (label = 'Program number')
        OVER (PARTITION BY file_path ORDER BY position) AS n_programs
    FROM every_label
    WHERE label IN ('Program number', 'Seam number')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, n_programs ORDER BY position) - 1 AS rank,
        label = 'Seam number' AND n_programs > 0 AND position < n_labels - 1 AS is_owned
    FROM counted
)
SELECT
    file_path, position, label,
    (CASE WHEN is_owned OR label = 'Program number' THEN n_programs END)::INTEGER AS program_slot,
    (CASE WHEN is_owned THEN rank END)::INTEGER AS seam_slot
FROM placed
