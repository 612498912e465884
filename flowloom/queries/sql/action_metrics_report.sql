-- uses: assignments, flows
WITH grouped AS (
    SELECT *, unnest(['actions', 'by_action_type', 'by_step']) AS section,
           unnest(['all', action_type, step_index::VARCHAR]) AS group_name
    FROM assignments
),
measured AS (
    SELECT section, group_name, unnest(['duration_s', 'frontend_ms', 'network_ms', 'server_ms']) AS measure,
           unnest([duration / 1000, frontend_time, network_time, server_time]) AS x
    FROM grouped
    UNION ALL
    SELECT 'flows', 'all', unnest(['duration_s', 'active_s', 'dead_time_s']),
           unnest([duration_s, active_s, dead_time_s]) FROM flows
)
SELECT section, group_name, measure, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean, median(x) AS median, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, sum(x) AS total
FROM measured
GROUP BY section, group_name, measure
