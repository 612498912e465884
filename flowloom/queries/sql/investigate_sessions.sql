-- uses: scenario_flows
SELECT flusso_id, user_id, session_ids, n_actions, duration_s, active_s, dead_time_s, max_step, completed, total_errors,
       categorie_beni
FROM scenario_flows
WHERE scenario = 'investigated'
