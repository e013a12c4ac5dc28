WITH typed AS (
    SELECT
        cells[1] AS line_number, cells[2] AS doser, cells[3] AS program,
        regexp_full_match(cells[9], ' *[Nn][Oo][Kk] *') AS rejected,
        TRY_CAST(replace(regexp_extract(
            cells[11], '^ *(-?\d{1,9}([.,]\d{1,3})?) *$', 1
        ), ',', '.') AS DECIMAL(12, 3)) AS volume,
        try_strptime(regexp_extract(
            cells[7], '^ *((\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) \d\d:\d\d:[0-5]\d(\.\d{3})?) *$', 1
        ), [
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M:%S.%g'
        ]) AS run_time
    FROM yielded_rows WHERE kind = 'production'
)
SELECT
    line_number, doser, program,
    count(*) AS n_seams,
    count(*) FILTER (rejected) AS n_rejected,
    sum(volume)::DECIMAL(22, 3) AS actual_volume,
    max(run_time) FILTER (year(run_time) BETWEEN 1970 AND 2099) AS last_run_at
FROM typed
GROUP BY ALL
