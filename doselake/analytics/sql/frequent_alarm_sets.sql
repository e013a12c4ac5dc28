WITH RECURSIVE items AS (
    SELECT DISTINCT message,
        dense_rank() OVER (ORDER BY line_number, doser, date_trunc('hour', logged_at)) AS basket
    FROM timed_messages
    WHERE message IS NOT NULL AND type IN ('WARNING', 'FAULT')
), contained AS (
    SELECT DISTINCT basket, []::VARCHAR[] AS members, max(basket) OVER () AS total FROM items
    UNION ALL
    SELECT basket, members || [message], total
    FROM contained JOIN items USING (basket)
    WHERE message > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, message) >= greatest(5, total / 100)
)
SELECT
    array_to_string(members, ';') AS messages,
    len(members)::INTEGER AS n_messages,
    count(*) AS n_baskets,
    count(*) / max(total) AS support
FROM contained
WHERE len(members) > 1
GROUP BY members
