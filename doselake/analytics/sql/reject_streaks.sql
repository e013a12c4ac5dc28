WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line_number, doser ORDER BY
        run_time, run_cells[1] NULLS FIRST, run_cells[2] NULLS FIRST, run_cells[3] NULLS FIRST,
        run_cells[4] NULLS FIRST, run_cells[5]
    ) AS run_no
    FROM timed_runs
), rejected AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY line_number, doser ORDER BY run_no) AS streak
    FROM numbered WHERE program_status = 'NOK'
)
SELECT
    line_number, doser,
    min(run_no) AS first_run_no,
    count(*) AS n_runs,
    min(run_time) AS started_at,
    max(run_time) AS ended_at
FROM rejected
GROUP BY line_number, doser, streak
HAVING count(*) >= 3
