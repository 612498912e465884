-- uses: kept_events
WITH steps AS (
    SELECT event_id, version, unnest(json_extract(event, '$.steps[*]')) AS step,
           generate_subscripts(json_extract(event, '$.steps[*]'), 1) AS step_place
    FROM kept_events
),
actions AS (
    SELECT event_id, version, step_place, step ->> 'pagina' AS pagina, unnest(json_extract(step, '$.actions[*]')) AS a,
           generate_subscripts(json_extract(step, '$.actions[*]'), 1) AS place
    FROM steps
),
kept AS (
    SELECT *, a ->> 'sessionId' AS session_id, (a ->> 'startTime')::BIGINT AS start_time
    FROM actions
    WHERE pagina IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, pagina, session_id, start_time ORDER BY step_place, place) = 1
)
SELECT event_id, pagina, version, count(*) AS action_count,
       max(start_time + coalesce((a ->> 'duration')::BIGINT, 0)) - min(start_time) AS elapsed_ms,
       coalesce(sum((a ->> 'frontendTime')::BIGINT), 0)::BIGINT AS frontend_ms,
       coalesce(sum((a ->> 'networkTime')::BIGINT), 0)::BIGINT AS network_ms,
       coalesce(sum((a ->> 'serverTime')::BIGINT), 0)::BIGINT AS server_ms,
       greatest(elapsed_ms - frontend_ms - network_ms - server_ms, 0) AS user_ms
FROM kept
GROUP BY event_id, pagina, version
