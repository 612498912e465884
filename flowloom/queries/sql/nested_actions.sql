-- One row per action nested in a kept event, and one per step or event without any.
-- uses: kept_events
WITH steps AS (
    SELECT event_id, unnest(json_extract(event, '$.steps[*]')) AS step,
           generate_subscripts(json_extract(event, '$.steps[*]'), 1)::INT AS step_place
    FROM kept_events
),
actions AS (
    SELECT event_id, step_place, unnest(json_extract(step, '$.actions[*]')) AS a,
           generate_subscripts(json_extract(step, '$.actions[*]'), 1)::INT AS action_place
    FROM steps
),
named_steps AS (
    SELECT event_id, step_place, (step ->> 'stepIndex')::INT AS step_index, step ->> 'stepLabel' AS step_label,
           step ->> 'pagina' AS pagina
    FROM steps
)
SELECT event_id, step_place, action_place, count(action_place) OVER (PARTITION BY event_id) AS n_actions,
       step_index, step_label, pagina, count(action_place) OVER (PARTITION BY event_id, step_place) AS matched_actions,
       (a ->> 'seq')::INT AS seq, a ->> 'sessionId' AS session_id, a ->> 'actionKey' AS action_key,
       a ->> 'actionType' AS action_type, (a ->> 'startTime')::BIGINT AS start_time,
       start_time + (a ->> 'duration')::BIGINT AS end_time, (a ->> 'duration')::BIGINT AS duration,
       (a ->> 'frontendTime')::BIGINT AS frontend_time, (a ->> 'networkTime')::BIGINT AS network_time,
       (a ->> 'serverTime')::BIGINT AS server_time
FROM kept_events LEFT JOIN named_steps USING (event_id) LEFT JOIN actions USING (event_id, step_place)
