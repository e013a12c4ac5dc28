SELECT
    file_path,
    lag(file_path) OVER in_order AS previous_path,
    line_number, kind, doser,
    (len(string_split(header, ';')) - 1)::INTEGER AS n_cells,
    (len(string_split(lag(header) OVER in_order, ';')) - 1)::INTEGER AS previous_n_cells,
    file_path = min(file_path) OVER (PARTITION BY line_number, kind, doser, header) AS is_new
FROM logs
WHERE line_number IS NOT NULL AND (kind <> 'production' OR doser IS NOT NULL)
WINDOW in_order AS (PARTITION BY line_number, kind, doser ORDER BY file_path)
QUALIFY header <> lag(header) OVER in_order
