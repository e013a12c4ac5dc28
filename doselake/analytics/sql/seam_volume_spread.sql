SELECT
    line_number, doser, program, seam,
    count(*) AS n_seams,
    avg(ratio) AS mean_ratio,
    stddev_samp(ratio) AS sd_ratio,
    median(ratio) AS median_ratio
FROM position_records
WHERE ratio IS NOT NULL
GROUP BY ALL
