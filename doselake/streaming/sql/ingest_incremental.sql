SELECT kind, array_to_string(stored, ';') AS row_text, count(*) AS n_copies
FROM yielded_rows
GROUP BY kind, stored
