WITH usable AS (
    SELECT * FROM position_records WHERE run_time IS NOT NULL AND actual_volume IS NOT NULL
), baselines AS (
    SELECT
        line_number, doser, program, seam, days.run_date,
        count(*) AS n,
        sum((actual_volume * 1000)::HUGEINT) AS total,
        sum((actual_volume * 1000)::HUGEINT * (actual_volume * 1000)::HUGEINT) AS squares,
        avg(actual_volume) AS baseline_mean,
        stddev_samp(actual_volume) AS baseline_sd
    FROM (SELECT DISTINCT line_number, doser, program, seam, run_date FROM usable) AS days
    JOIN usable USING (line_number, doser, program, seam)
    WHERE days.run_date - usable.run_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT
    line_number, doser, program, seam, run_time, actual_volume,
    n AS n_baseline, baseline_mean, baseline_sd
FROM (
    SELECT *, n * (actual_volume * 1000)::HUGEINT - total AS distance
    FROM usable JOIN baselines USING (line_number, doser, program, seam, run_date)
)
WHERE n >= 20 AND distance * distance * (n - 1) > 9 * n * (n * squares - total * total)
