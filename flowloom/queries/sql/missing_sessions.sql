-- uses: parse_session_id_list, lookup_sessions
SELECT session_id,
       CASE WHEN session_id NOT IN (SELECT session_id FROM user_sessions) THEN 'unknown'
            WHEN session_id NOT IN (SELECT session_id FROM user_sessions WHERE trim(user_id, $white_space) <> '')
            THEN 'untagged'
            ELSE 'out_of_range' END AS reason
FROM parse_session_id_list ANTI JOIN lookup_sessions USING (session_id)
