-- uses: distinct_actions, upsert_current_sessions
WITH counted AS (
    SELECT session_id, count(*) AS n FROM distinct_actions WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_id, coalesce(n, 0) AS found_actions, user_action_count AS declared_actions,
       CASE WHEN arrived_at IS NULL THEN 'no_session' WHEN n IS NULL THEN 'no_actions'
            WHEN user_action_count IS NULL THEN 'undeclared' WHEN n < user_action_count THEN 'short'
            WHEN n > user_action_count THEN 'over' ELSE 'complete' END AS verdict
FROM counted FULL JOIN upsert_current_sessions USING (session_id)
