-- uses: scenario_flows
SELECT flusso_id, user_id, local_day, session_ids, n_actions, duration_s, active_s, max_step, completed, total_errors,
       categorie_beni
FROM scenario_flows
WHERE scenario = 'on_time' AND settles_at <= (SELECT max(arrived_at) FROM raw_actions)
