-- uses: assignments
WITH keys AS (
    SELECT action_key, count(*) AS n_actions,
           round_even(sum(duration) / count(duration), 0)::BIGINT / 1000 AS mean_duration_s,
           quantile_cont(duration / 1000, 0.5) AS median_duration_s,
           quantile_cont(duration / 1000, 0.95) AS p95_duration_s,
           avg(frontend_time::DOUBLE) AS mean_frontend_ms, avg(network_time::DOUBLE) AS mean_network_ms,
           avg(server_time::DOUBLE) AS mean_server_ms
    FROM assignments
    GROUP BY action_key
)
SELECT row_number() OVER (ORDER BY coalesce(mean_duration_s, 0) DESC, action_key)::INT AS place, * FROM keys
QUALIFY place <= 15
