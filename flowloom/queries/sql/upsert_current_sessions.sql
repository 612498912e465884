SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at)
FROM user_sessions
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id
    ORDER BY arrived_at DESC, user_id, start_time, end_time, duration, user_action_count, total_error_count, bounce,
             browser_type, country, city
)
