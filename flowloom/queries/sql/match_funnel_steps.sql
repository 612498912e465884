-- uses: matches
SELECT user_id, local_day, session_id, start_time, action_name, action_key, step_index, entry_no FROM matches
