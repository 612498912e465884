-- uses: assignments
SELECT flusso_id, step_index,
       replace(strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS "start",
       replace(strftime(epoch_ms(end_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS "end",
       duration / 1000 AS duration_s, frontend_time AS frontend_ms, network_time AS network_ms,
       server_time AS server_ms,
       action_key AS actionKey, action_type AS actionType, action_name AS actionName, session_id AS sessionId,
       coalesce(request_error_count, 0) AS request_errors, coalesce(javascript_error_count, 0) AS js_errors
FROM assignments
