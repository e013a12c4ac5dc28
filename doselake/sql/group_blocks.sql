-- The complete groups of the flat logs.
SELECT
    file_path, kind, line_number, width, line_no, position,
    cells[position + 1 : position + width] AS block,
    list_max(block) > '' AS is_filled
FROM (
    SELECT *, (unnest(range(len(cells) // width)) * width)::INTEGER AS position
    FROM data_lines WHERE width IS NOT NULL
)
