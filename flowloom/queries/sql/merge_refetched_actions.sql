-- uses: distinct_actions, staged_rows
WITH stored AS (SELECT local_day, $source_columns FROM distinct_actions WHERE start_time IS NOT NULL),
fresh AS (
    SELECT DISTINCT local_day, $source_columns
    FROM staged_rows
    WHERE start_time IS NOT NULL AND session_id IS NOT NULL
    QUALIFY chunk_id = max(chunk_id) OVER (PARTITION BY local_day, session_id)
),
merged AS (FROM stored ANTI JOIN fresh USING (local_day, session_id) UNION ALL FROM fresh),
sides AS (
    SELECT 'before' AS side, * FROM stored
    UNION ALL SELECT 'removed', * FROM (FROM stored EXCEPT FROM merged)
    UNION ALL SELECT 'added', * FROM (FROM merged EXCEPT FROM stored)
    UNION ALL SELECT 'after', * FROM merged
)
SELECT local_day, count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'removed') AS rows_removed,
       count(*) FILTER (side = 'added') AS rows_added, count(*) FILTER (side = 'after') AS rows_after,
       coalesce(sum(duration) FILTER (side = 'after'), 0)::BIGINT AS duration_ms
FROM sides
GROUP BY local_day
