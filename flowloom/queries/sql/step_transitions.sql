-- uses: assignments
WITH pairs AS (
    SELECT flusso_id, step_index AS from_step, lead(step_index) OVER flow AS to_step,
           lead(start_time) OVER flow - start_time AS gap
    FROM assignments
    WINDOW flow AS (PARTITION BY flusso_id ORDER BY action_no, step_index)
)
SELECT from_step, to_step, count(*) AS moves, count(DISTINCT flusso_id) AS n_flussi,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share, quantile_cont(gap, 0.5) AS median_gap_ms
FROM pairs
GROUP BY from_step, to_step
