WITH loads AS (
    SELECT cells[1] AS line_number, loaded_at, list(cells ORDER BY cells) AS content
    FROM (SELECT loaded_at, [*COLUMNS(* EXCLUDE (loaded_at))] AS cells FROM seam_history)
    GROUP BY ALL
)
SELECT
    line_number, loaded_at,
    len(content) AS n_rows,
    min(loaded_at) OVER (PARTITION BY content) AS first_loaded_at,
    first_loaded_at < loaded_at AS is_rerun
FROM (SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM loads)
