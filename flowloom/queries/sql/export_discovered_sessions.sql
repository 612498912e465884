-- uses: discovered_sessions
SELECT DISTINCT session_id FROM discovered_sessions
