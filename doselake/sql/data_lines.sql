-- The lines of logs that differ from their header, cut into cells.
SELECT logs.* EXCLUDE (header), line_no, line_text, string_split(line_text, ';')[:-2] AS cells
FROM logs
JOIN landing_lines USING (file_path)
WHERE line_text <> header
