WITH loaded AS (
    SELECT
        prod_line_number AS line_number,
        make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        count(DISTINCT loaded_at) AS loads,
        count(*) AS filled
    FROM seam_history GROUP BY ALL
), reported AS (
    SELECT
        line_number, written_at::DATE AS load_date,
        count(*) AS reports,
        count(n_empty_programs) AS complete,
        sum(n_empty_seams)::BIGINT AS blank
    FROM report_summaries WHERE kind = 'production' GROUP BY ALL
)
SELECT
    line_number, load_date,
    coalesce(loads, 0) AS n_loads,
    coalesce(filled, 0) AS n_rows,
    coalesce(reports, 0) AS n_reports,
    coalesce(complete, 0) AS n_complete_reports,
    coalesce(blank, 0) AS n_empty_seams,
    CASE WHEN n_reports > 0 THEN n_rows / nullif(n_rows + n_empty_seams, 0) END AS filled_share
FROM loaded
FULL JOIN reported USING (line_number, load_date)
