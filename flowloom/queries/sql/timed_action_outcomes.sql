-- uses: clean_actions, timed_assignments
WITH measured AS (
    SELECT place, flusso_id, step_index, count(*) OVER (PARTITION BY flusso_id, step_index) AS matched_actions,
           max(step_index) OVER flow AS max_step,
           round_even((max(end_time) OVER flow - min(start_time) OVER flow) / 10, 0)::BIGINT / 100 AS duration_s
    FROM timed_assignments
    WINDOW flow AS (PARTITION BY flusso_id)
)
SELECT user_id, session_id, start_time, action_key, measured.* EXCLUDE (place)
FROM clean_actions LEFT JOIN measured USING (place)
