-- The squared distance is summed over three uncorrelated directions.
WITH readings AS (
    SELECT
        line_number, doser, program, seam, run_time, seam_status,
        ratio AS x,
        (peak_pressure * 1000) / (upper_limit * 1000) AS y,
        (lowest_pressure * 1000) / (lower_limit * 1000) AS z
    FROM seam_records
    WHERE doser IS NOT NULL AND upper_limit > 0 AND lower_limit > 0 AND x + y + z IS NOT NULL
), models AS (
    SELECT
        line_number, doser,
        [avg(x), avg(y), avg(z)] AS means,
        [stddev(x), stddev(y), stddev(z)] AS deviations,
        corr(x, y) AS xy, corr(x, z) AS xz, corr(y, z) AS yz
    FROM readings
    WHERE least(x, y, z) > 0 AND greatest(x, y, z) < 2
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y) AND min(z) < max(z)
), directions AS (
    SELECT
        *,
        1 - xy * xy AS b_variance,
        (yz - xy * xz) / b_variance AS slope,
        1 - xz * xz - slope * slope * b_variance AS c_variance,
        (x - means[1]) / deviations[1] AS a,
        (y - means[2]) / deviations[2] - xy * a AS b,
        (z - means[3]) / deviations[3] - xz * a - slope * b AS c
    FROM readings JOIN models USING (line_number, doser)
    WHERE abs(xy) < 1
)
SELECT
    line_number, doser, program, seam, run_time, seam_status,
    a * a + b * b / b_variance + c * c / c_variance AS score
FROM directions
WHERE b_variance * c_variance >= 0.000001 AND score > 16.27
