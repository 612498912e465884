-- uses: kept_events, nested_actions
WITH flows AS MATERIALIZED (
    SELECT event_id, regexp_replace(event_id, '^f:', '') AS flusso_id, event ->> '$.userId' AS user_id, local_day,
           coalesce(list_aggregate(event ->> '$.categories[*]', 'string_agg', ','), 'Altro') AS categorie_beni,
           max_step, completed, total_errors
    FROM kept_events
)
SELECT event_id, step_place, action_place, flows.* EXCLUDE (event_id),
       nested_actions.* EXCLUDE (event_id, step_place, action_place)
FROM flows JOIN nested_actions USING (event_id)
