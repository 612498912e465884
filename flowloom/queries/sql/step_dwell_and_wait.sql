-- uses: assignments
SELECT *, (step_end - step_start) / 1000 AS dwell_s,
       (lead(step_start) OVER (PARTITION BY flusso_id ORDER BY step_index) - step_end) / 1000 AS wait_to_next_step_s
FROM (
    SELECT flusso_id, step_index, count(*) AS n_actions, min(start_time) AS step_start, max(end_time) AS step_end
    FROM assignments
    GROUP BY flusso_id, step_index
)
