SELECT
    line_number,
    date_trunc('hour', logged_at) AS hour_start,
    sum(n_copies)::BIGINT AS n_messages,
    sum(CASE type WHEN 'WARNING' THEN n_copies ELSE 0 END)::BIGINT AS n_warnings,
    sum(CASE type WHEN 'FAULT' THEN n_copies ELSE 0 END)::BIGINT AS n_faults
FROM message_records
WHERE logged_at IS NOT NULL
GROUP BY ALL
