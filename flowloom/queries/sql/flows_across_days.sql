-- uses: scenario_flows
SELECT flusso_id, user_id, local_day, block_start, n_days, session_ids, n_actions, duration_s, active_s, max_step,
       completed
FROM scenario_flows
WHERE scenario = 'across_days'
