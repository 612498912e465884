-- uses: step_dwell_and_wait, step_catalog, flows
WITH dwells AS (SELECT *, step_end - step_start AS ms FROM step_dwell_and_wait)
SELECT step_index, step_label, count(*) AS n_flussi, sum(n_actions)::BIGINT AS n_actions,
       round_even(1000 * count(*) / any_value(all_flows), 0) / 1000 AS reach_rate, count(ms) AS dwell_count,
       min(ms) / 1000 AS dwell_min, max(ms) / 1000 AS dwell_max, sum(ms) / count(ms) / 1000 AS dwell_mean,
       quantile_cont(ms, 0.5) / 1000 AS dwell_median, quantile_cont(ms, 0.9) / 1000 AS dwell_p90,
       quantile_cont(ms, 0.95) / 1000 AS dwell_p95, sum(ms) / 1000 AS dwell_sum
FROM dwells JOIN (SELECT DISTINCT step_index, step_label FROM step_catalog) USING (step_index),
     (SELECT count(*) AS all_flows FROM flows)
GROUP BY step_index, step_label
