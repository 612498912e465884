-- uses: assignments
WITH daily AS (
    SELECT local_day, step_index, count(*) AS n_values, quantile_cont(server_time, 0.95) AS p95_server_ms
    FROM assignments
    WHERE server_time IS NOT NULL
    GROUP BY local_day, step_index
)
SELECT d.*, count(e.local_day)::INT AS baseline_days,
       CASE WHEN baseline_days >= 3 THEN median(e.p95_server_ms) END AS baseline_ms,
       coalesce(d.p95_server_ms > 1.5 * baseline_ms, false) AS regressed
FROM daily d LEFT JOIN daily e ON e.step_index = d.step_index AND e.local_day BETWEEN d.local_day - 7
AND d.local_day - 1
GROUP BY d.local_day, d.step_index, d.n_values, d.p95_server_ms
