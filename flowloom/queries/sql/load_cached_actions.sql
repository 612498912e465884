-- uses: delivered_rows, staged_rows, day_fetch_status
WITH whole AS (SELECT local_day FROM day_fetch_status WHERE status = 'actions'),
loaded AS (
    SELECT local_day, 'consolidated' AS tier, $source_columns FROM delivered_rows SEMI JOIN whole USING (local_day)
    UNION
    SELECT local_day, 'staging', $source_columns FROM staged_rows ANTI JOIN whole USING (local_day)
    WHERE start_time IS NOT NULL
)
SELECT local_day, tier, count(*) AS action_rows, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users,
       coalesce(sum(duration), 0)::BIGINT AS duration_ms
FROM loaded
GROUP BY local_day, tier
