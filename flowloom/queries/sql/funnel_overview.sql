-- uses: flows, assignments
SELECT count(*) AS n_flussi, count(*) FILTER (max_step >= 6) AS completed, count(*) FILTER (max_step < 6) AS abandoned,
       round_even(1000 * count(*) FILTER (max_step >= 6) / nullif(count(*), 0), 0) / 1000 AS completion_rate,
       (SELECT count(*) FROM assignments) AS n_matched_actions,
       (SELECT count(DISTINCT action_key) FROM assignments) AS n_unique_action_keys,
       (SELECT count(DISTINCT (flusso_id, step_index)) FROM assignments) AS n_step_breakdown_rows
FROM flows
