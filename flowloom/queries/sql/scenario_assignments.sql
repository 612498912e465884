-- uses: scenario_matches, scenario_flow_actions
WITH kept AS (
    SELECT * REPLACE (flow_day AS local_day), local_day AS action_day
    FROM (SELECT * FROM scenario_matches JOIN scenario_flow_actions USING (scenario, place))
    QUALIFY can_repeat OR place = min(place) OVER (PARTITION BY scenario, flusso_id, step_index)
)
SELECT *, dense_rank() OVER (PARTITION BY scenario, flusso_id ORDER BY place)::INT AS action_no FROM kept
