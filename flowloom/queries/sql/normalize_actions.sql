-- uses: clean_actions
SELECT session_id, user_id, action_name, action_key, action_type, target_url, start_time, end_time, local_day,
       epoch_ms(start_time) AS started_at, epoch_ms(end_time) AS ended_at, duration / 1000 AS duration_s,
       frontend_time, network_time, server_time
FROM clean_actions
