-- uses: lookup_sessions, session_day_windows
SELECT session_id, local_day AS window_day, window_start, window_end
FROM lookup_sessions JOIN session_day_windows USING (local_day)
