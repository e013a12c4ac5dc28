SELECT
    line_number, doser, program, seam,
    count(*) AS n_seams,
    count(*) FILTER (above > 0) AS n_over,
    count(*) FILTER (below > 0) AS n_under,
    count(*) FILTER ((above > 0 OR below > 0) AND seam_status = 'OK') AS n_passed,
    max(greatest(above, below))::DECIMAL(22, 3) AS max_excess
FROM (
    SELECT *, peak_pressure - upper_limit AS above, lower_limit - lowest_pressure AS below
    FROM position_records
)
WHERE above IS NOT NULL AND below IS NOT NULL
GROUP BY ALL
HAVING n_over + n_under > 0
