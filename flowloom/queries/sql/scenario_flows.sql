-- uses: scenario_assignments, key_categories
WITH goods AS (
    SELECT scenario, flusso_id, string_agg(DISTINCT category, ',' ORDER BY category) AS categories
    FROM scenario_assignments JOIN key_categories USING (action_key)
    GROUP BY scenario, flusso_id
),
measured AS (
    SELECT scenario, flusso_id, user_id, local_day, flusso_number, min(start_time) AS block_start,
           max(end_time) AS block_end, max(start_time) AS last_start, count(DISTINCT action_day)::INT AS n_days,
           list_sort(list_distinct(list(session_id))) AS session_ids, min(session_id) AS session_id,
           count(*) AS n_actions, count(DISTINCT action_key) AS n_unique_actions,
           coalesce(sum(duration), 0) AS active_ms,
           max(step_index) AS max_step, count(DISTINCT step_index)::INT AS n_steps,
           coalesce(sum(request_error_count), 0)::BIGINT AS request_errors,
           coalesce(sum(javascript_error_count), 0)::BIGINT AS js_errors, max(settles_at) AS settles_at
    FROM scenario_assignments
    GROUP BY scenario, flusso_id, user_id, local_day, flusso_number
)
SELECT *, round_even((block_end - block_start) / 10, 0)::BIGINT / 100 AS duration_s,
       round_even(active_ms / 10, 0)::BIGINT / 100 AS active_s,
       round_even((block_end - block_start - active_ms) / 10, 0)::BIGINT / 100 AS dead_time_s,
       max_step >= 6 AS completed, max_step < 6 AS abandoned, request_errors + js_errors AS total_errors,
       total_errors > 0 AS has_error, coalesce(categories, 'Altro') AS categorie_beni
FROM measured LEFT JOIN goods USING (scenario, flusso_id)
