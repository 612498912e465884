-- uses: distinct_actions, discovered_sessions
SELECT * FROM distinct_actions JOIN discovered_sessions USING (local_day, session_id)
