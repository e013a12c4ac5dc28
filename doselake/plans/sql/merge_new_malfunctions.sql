SELECT * EXCLUDE (loaded_at), false AS is_new FROM malfunction_history
UNION ALL
SELECT *, true FROM (
    SELECT nullable[1], nullable[2], nullable[3], nullable[4], nullable[5], nullable[6], nullable[7]
    FROM yielded_rows WHERE kind = 'malfunction'
    EXCEPT
    SELECT * EXCLUDE (loaded_at) FROM malfunction_history
)
