WITH shares AS (
    SELECT
        line_number, doser, program, seam,
        count(*) AS n_judged,
        count(*) FILTER (seam_status = 'NOK') AS n_rejected
    FROM position_records WHERE seam_status IN ('OK', 'NOK')
    GROUP BY ALL
)
SELECT
    line_number,
    row_number() OVER (
        PARTITION BY line_number
        ORDER BY n_rejected / n_judged DESC, n_judged DESC, doser, program, seam
    )::INTEGER AS place,
    doser, program, seam, n_judged, n_rejected,
    n_rejected / n_judged AS reject_share
FROM shares
WHERE n_judged >= 20 AND n_rejected > 0
QUALIFY place <= 5
