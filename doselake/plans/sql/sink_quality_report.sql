SELECT
    report_name || '0' AS report_name,
    row_number() OVER (PARTITION BY report_name ORDER BY is_total, message, extra) AS line_no,
    CASE extra WHEN 0 THEN message ELSE '' END AS line_text
FROM (
    SELECT *, unnest(range(CASE kind WHEN 'production' THEN 1 ELSE 3 END)) AS extra
    FROM report_lines
)
