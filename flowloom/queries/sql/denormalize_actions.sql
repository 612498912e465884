-- uses: distinct_actions, upsert_current_sessions
SELECT session_id, action_name, action_type, a.start_time, a.end_time, a.duration, s.user_id,
       user_action_count AS session_action_count, total_error_count AS session_total_errors,
       s.duration AS session_duration,
       s.bounce, s.browser_type, s.country, s.city
FROM distinct_actions a JOIN upsert_current_sessions s USING (session_id)
