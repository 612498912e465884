-- uses: assignments, step_dwell_and_wait
SELECT flusso_id, step_index, row_number() OVER (step ORDER BY action_no)::INT AS place,
       replace(strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS start_iso,
       replace(strftime(epoch_ms(end_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS end_iso,
       duration / 1000 AS duration_s, server_time AS server_ms, session_id, action_name, action_key,
       coalesce(request_error_count, 0) AS request_errors, coalesce(javascript_error_count, 0) AS js_errors, dwell_s,
       wait_to_next_step_s, max(server_time) OVER step AS step_max_server_ms,
       max(server_time) OVER flow AS flow_max_server_ms,
       max(step_index) OVER flow >= 6 AS completed
FROM assignments JOIN step_dwell_and_wait USING (flusso_id, step_index)
WINDOW step AS (PARTITION BY flusso_id, step_index), flow AS (PARTITION BY flusso_id)
