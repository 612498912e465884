-- uses: assignments, flows, step_catalog
WITH targets AS (
    SELECT DISTINCT target, step_index AS target_step, pagina
    FROM (VALUES ('salva', 6), ('stampa', 7), ('firma', 8)) AS named (target, step_index)
    JOIN step_catalog USING (step_index)
),
kept AS (
    SELECT *
    FROM assignments JOIN targets USING (pagina) JOIN (SELECT flusso_id, max_step FROM flows) USING (flusso_id)
    WHERE max_step >= target_step
    QUALIFY row_number() OVER (PARTITION BY flusso_id, target, session_id, start_time ORDER BY step_index,
         action_no) = 1
),
pages AS (
    SELECT flusso_id, target, max(end_time) - min(start_time) AS elapsed, coalesce(sum(frontend_time), 0) AS frontend,
           coalesce(sum(network_time), 0) AS network, coalesce(sum(server_time), 0) AS server,
           frontend + network + server AS machine, count(*) AS action_count
    FROM kept
    GROUP BY flusso_id, target
)
SELECT flusso_id, target, round_even(elapsed / 10, 0)::BIGINT / 100 AS elapsed_seconds,
       round_even(machine / 10, 0)::BIGINT / 100 AS machine_seconds,
       round_even(greatest(elapsed - machine, 0) / 10, 0)::BIGINT / 100 AS user_seconds,
       round_even(frontend / 10, 0)::BIGINT / 100 AS frontend_seconds,
       round_even(network / 10, 0)::BIGINT / 100 AS network_seconds,
       round_even(server / 10, 0)::BIGINT / 100 AS server_seconds, action_count
FROM pages
WHERE elapsed IS NOT NULL
