SELECT kind, stored[1] AS line_number, count(*) AS n_rows, count(DISTINCT stored) AS n_distinct
FROM yielded_rows
GROUP BY ALL
