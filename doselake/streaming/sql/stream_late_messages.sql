WITH timed AS (
    SELECT
        prod_doser_line_number AS line_number,
        make_timestamp(epoch_us(loaded_at)) AS loaded_at,
        instant
    FROM malfunction_history LEFT JOIN time_cells ON cell = prod_doser_malf_dt
), marks AS (
    SELECT line_number, loaded_at, max(max(instant)) OVER (
        PARTITION BY line_number ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM timed GROUP BY line_number, loaded_at
)
SELECT
    line_number, loaded_at, high_mark,
    count(*) AS n_rows,
    count(*) FILTER (instant IS NULL) AS n_untimed,
    count(*) FILTER (instant < high_mark - INTERVAL 24 HOURS) AS n_late
FROM timed
JOIN marks USING (line_number, loaded_at)
GROUP BY ALL
