-- uses: assignments
SELECT flusso_id, action_no, step_index, step_label, user_id, local_day, flusso_number, session_id, action_key,
       action_type, start_time, end_time, duration, frontend_time, network_time, server_time, request_error_count,
       javascript_error_count
FROM assignments
