WITH RECURSIVE ratios AS (
    SELECT line_number, doser, ratio FROM seam_records WHERE doser IS NOT NULL AND ratio IS NOT NULL
), estimates AS (
    SELECT 0 AS iteration, line_number, doser, median(ratio) AS gain FROM ratios GROUP BY ALL
    UNION ALL
    SELECT iteration + 1, line_number, doser,
        weighted_avg(ratio, if(abs(ratio - gain) <= 0.02, 1, 0.02 / abs(ratio - gain)))
    FROM estimates JOIN ratios USING (line_number, doser)
    WHERE iteration < 10
    GROUP BY iteration, line_number, doser
)
SELECT line_number, doser, count(*) AS n_seams, gain, avg(ratio) AS mean_ratio
FROM estimates
JOIN ratios USING (line_number, doser)
WHERE iteration = 10
GROUP BY ALL
