WITH RECURSIVE edges AS (
    SELECT message, earlier, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY message) AS share
    FROM (
        SELECT message, lag(message) OVER in_order AS earlier
        FROM timed_messages
        WHERE message IS NOT NULL AND type IN ('WARNING', 'FAULT')
        WINDOW in_order AS (PARTITION BY line_number, doser ORDER BY time_order)
        QUALIFY logged_at <= lag(logged_at) OVER in_order + INTERVAL 600 SECONDS
    )
    WHERE message <> earlier
    GROUP BY message, earlier
), nodes AS (
    SELECT message, count(*) OVER () AS n, message NOT IN (SELECT message FROM edges) AS dangles
    FROM (SELECT message FROM edges UNION SELECT earlier FROM edges)
), ranks AS (
    SELECT 0 AS iteration, message, n, dangles, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, message, n, dangles,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(score * dangles::INTEGER) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT earlier AS message, sum(score * share) AS inflow
        FROM ranks JOIN edges USING (message) GROUP BY earlier
    ) USING (message)
    WHERE iteration < 20
)
SELECT
    message, score,
    (SELECT coalesce(sum(weight), 0) FROM edges WHERE earlier = ranks.message)::BIGINT
        AS n_followers
FROM ranks
WHERE iteration = 20
