-- uses: kept_events, nested_actions, step_catalog
WITH catalogue AS (SELECT DISTINCT step_index, pagina AS listed_page FROM step_catalog),
wanted AS (
    SELECT event_id, target, local_day, json_keys(event) AS old_names, max_step >= step AS reached,
           (SELECT max(n_actions) FROM nested_actions WHERE event_id = e.event_id) AS n_step_actions,
           coalesce((SELECT arg_min(pagina, step_place) FROM nested_actions
                     WHERE event_id = e.event_id AND step_index = step AND trim(pagina, $white_space) <> ''),
                    (SELECT listed_page FROM catalogue WHERE step_index = step)) AS page
    FROM kept_events e, (VALUES ('salva', 6), ('stampa', 7), ('firma', 8)) AS targets(target, step)
    WHERE version = 4
),
kept AS (
    SELECT * FROM wanted JOIN nested_actions USING (event_id) LEFT JOIN catalogue USING (step_index)
    WHERE reached AND page IN (pagina, listed_page) AND session_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, target, session_id, start_time ORDER BY step_place, action_place) = 1
),
sums AS (
    SELECT event_id, target, max(start_time + coalesce(duration, 0)) - min(start_time) AS elapsed,
           coalesce(sum(frontend_time), 0) AS frontend, coalesce(sum(network_time), 0) AS network,
           coalesce(sum(server_time), 0) AS server, frontend + network + server AS machine, count(*) AS action_count
    FROM kept GROUP BY event_id, target
)
SELECT event_id, target, local_day, 5 AS version,
       list_sort(list_concat([name FOR name IN old_names IF name NOT IN ('salva', 'stampa', 'firma')],
                             list(target) FILTER (action_count > 0) OVER (PARTITION BY event_id))) AS field_names,
       n_step_actions, round_even(elapsed / 10, 0)::BIGINT / 100 AS elapsed_seconds,
       round_even(machine / 10, 0)::BIGINT / 100 AS machine_seconds,
       round_even(if(elapsed < machine, 0, elapsed - machine) / 10, 0)::BIGINT / 100 AS user_seconds,
       round_even(frontend / 10, 0)::BIGINT / 100 AS frontend_seconds,
       round_even(network / 10, 0)::BIGINT / 100 AS network_seconds,
       round_even(server / 10, 0)::BIGINT / 100 AS server_seconds, action_count
FROM wanted LEFT JOIN sums USING (event_id, target)
