SELECT
    line_number, message, n_records,
    row_number() OVER ranked AS place,
    n_records / sum(n_records) OVER whole AS share,
    sum(n_records) OVER ranked / sum(n_records) OVER whole AS cumulative_share
FROM (
    SELECT line_number, message, count(*) AS n_records
    FROM message_records WHERE type IN ('FAULT', 'WARNING') AND message IS NOT NULL
    GROUP BY ALL
)
WINDOW
    whole AS (PARTITION BY line_number),
    ranked AS (PARTITION BY line_number ORDER BY n_records DESC, message)
