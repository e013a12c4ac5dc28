WITH RECURSIVE series AS (
    SELECT line_number, doser, run_date, median(ratio) AS value
    FROM seam_records
    WHERE doser IS NOT NULL AND run_date IS NOT NULL AND ratio IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT 0 AS depth, line_number, doser, [min(run_date), max(run_date)] AS ends
    FROM series GROUP BY ALL
    UNION ALL
    SELECT depth + 1, line_number, doser, unnest([[ends[1], run_date], [next_date, ends[2]]])
    FROM (
        SELECT * FROM (
            SELECT
                *,
                min(run_date) OVER later AS next_date,
                var_pop(value) OVER whole * count(*) OVER whole
                    - var_pop(value) OVER so_far * count(*) OVER so_far
                    - var_pop(value) OVER later * count(*) OVER later AS gain
            FROM stretches JOIN series USING (line_number, doser)
            WHERE run_date BETWEEN ends[1] AND ends[2]
            WINDOW
                whole AS (PARTITION BY line_number, doser, ends),
                so_far AS (whole ORDER BY run_date),
                later AS (whole ORDER BY run_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            QUALIFY count(*) OVER so_far >= 2 AND count(*) OVER later >= 2 AND gain > 0.0005
        )
        QUALIFY 1 = row_number()
            OVER (PARTITION BY line_number, doser, ends ORDER BY round(gain, 12) DESC, run_date)
    )
)
SELECT
    line_number, doser,
    ends[1] AS first_date,
    ends[2] AS last_date,
    count(*) AS n_days,
    avg(value) AS mean_ratio
FROM (
    SELECT * FROM stretches JOIN series USING (line_number, doser)
    WHERE run_date BETWEEN ends[1] AND ends[2]
    QUALIFY depth = max(depth) OVER (PARTITION BY line_number, doser, run_date)
)
GROUP BY ALL
