-- One row per earlier report: what its name tells and what its lines state.
WITH stated AS (
    SELECT
        report_name, line_text,
        TRY_CAST(regexp_extract(line_text,
            '^Number of (Malfunction|Doser configuration) details missing:\t(\d{1,9})$', 2
        ) AS BIGINT) AS missing,
        TRY_CAST(regexp_extract(line_text,
            '(?s)^Program Details:::\t.*\t:::---(\d{1,9})\tempty seams detected$', 1
        ) AS BIGINT) AS seams,
        TRY_CAST(regexp_extract(line_text,
            '^Number of Empty Programs:\t(\d{1,9})$', 1
        ) AS BIGINT) AS programs
    FROM report_history
)
SELECT
    report_name,
    CASE regexp_extract(report_name, '_(BALog|DosLog|seamLog)\d{13}$', 1)
        WHEN 'BALog' THEN 'malfunction' WHEN 'DosLog' THEN 'config' WHEN 'seamLog' THEN 'production'
    END AS kind,
    CASE WHEN kind IS NOT NULL THEN make_timestamp(right(report_name, 13)::BIGINT * 1000) END
        AS written_at,
    nullif(regexp_extract(report_name, '(?s)^[^_]*_.{4}(.{4})', 1), '') AS line_number,
    sum(missing)::BIGINT AS n_missing,
    sum(seams)::BIGINT AS n_empty_seams,
    sum(programs)::BIGINT AS n_empty_programs,
    count(*) FILTER (line_text <> '' AND coalesce(missing, seams, programs) IS NULL) AS n_unreadable
FROM stated
GROUP BY report_name
