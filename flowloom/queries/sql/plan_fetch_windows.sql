WITH RECURSIVE windows AS (
    SELECT floor(start_time / 7776000000)::BIGINT * 7776000000 AS start_ms, start_ms + 7776000000 AS end_ms, 0 AS depth,
           list(start_time) AS starts
    FROM raw_actions
    WHERE start_time IS NOT NULL
    GROUP BY start_ms
    UNION ALL
    SELECT half[1], half[2], depth + 1, [t FOR t IN starts IF t >= half[1] AND t < half[2]]
    FROM (
        SELECT depth, starts, start_ms + (end_ms - start_ms) // 2 AS middle,
               unnest([[start_ms, middle], [middle, end_ms]]) AS half
        FROM windows
        WHERE len(starts) >= 5000 AND end_ms - start_ms > 1000
    )
)
SELECT start_ms, end_ms, depth, len(starts) AS n_rows, len(starts) < 5000 AS fits
FROM windows
WHERE len(starts) < 5000 OR end_ms - start_ms <= 1000
