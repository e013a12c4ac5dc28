WITH instants AS (
    SELECT
        line_number, doser, run_time,
        sum(n_copies) AS n_rows,
        run_time > INTERVAL 2 HOURS
            + lag(run_time) OVER (PARTITION BY line_number, doser ORDER BY run_time) AS opens
    FROM seam_records
    WHERE doser IS NOT NULL AND run_time IS NOT NULL
    GROUP BY line_number, doser, run_time
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY line_number, doser ORDER BY run_time) AS session
    FROM instants
)
SELECT
    line_number, doser,
    min(run_time) AS started_at,
    max(run_time) AS ended_at,
    sum(n_rows)::BIGINT AS n_rows
FROM numbered
GROUP BY line_number, doser, session
