-- uses: scenario_flows, flows
SELECT flusso_id, n.local_day, if(o.n_actions IS NULL, 'added', 'changed') AS change,
       o.block_start AS old_block_start, n.block_start AS new_block_start, o.n_actions AS old_n_actions,
       n.n_actions AS new_n_actions, o.max_step AS old_max_step, n.max_step AS new_max_step
FROM flows n LEFT JOIN (SELECT * FROM scenario_flows WHERE scenario = 'on_time') o USING (flusso_id)
WHERE (o.block_start, o.n_actions, o.max_step) IS DISTINCT FROM (n.block_start, n.n_actions, n.max_step)
