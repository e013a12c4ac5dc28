-- The shape is found by halving a bracket on the likelihood equation.
WITH RECURSIVE intervals AS (
    SELECT line_number, max(seconds_since) OVER of_line AS longest, seconds_since / longest AS x
    FROM breakdown_starts
    WHERE seconds_since IS NOT NULL
    WINDOW of_line AS (PARTITION BY line_number)
    QUALIFY count(*) OVER of_line >= 5 AND min(seconds_since) OVER of_line < longest
), brackets AS (
    SELECT DISTINCT line_number, 1::DOUBLE AS shape, 20::DOUBLE AS step FROM intervals
    UNION ALL
    SELECT
        line_number,
        shape * exp(step * sign(1 / shape + avg(ln(x)) - weighted_avg(ln(x), pow(x, shape)))),
        step / 2
    FROM brackets JOIN intervals USING (line_number)
    WHERE step > 1e-14
    GROUP BY line_number, shape, step
)
SELECT
    line_number,
    count(*) AS n_intervals,
    shape,
    max(longest) / 3600 * pow(avg(pow(x, shape)), 1 / shape) AS scale_hours
FROM brackets
JOIN intervals USING (line_number)
WHERE step <= 1e-14
GROUP BY line_number, shape
