-- uses: flows
SELECT flusso_id, user_id, local_day, session_ids, session_id, n_actions, n_unique_actions, duration_s, active_s,
       dead_time_s, max_step, n_steps, completed, abandoned, request_errors, js_errors, total_errors, has_error,
       categorie_beni
FROM flows
