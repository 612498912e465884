-- uses: distinct_actions, session_windows
SELECT window_day, session_id, user_id, action_name, start_time, end_time, duration
FROM distinct_actions JOIN session_windows USING (session_id)
WHERE start_time >= window_start AND start_time < window_end
