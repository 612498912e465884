-- uses: flows, assignments
WITH endings AS (
    SELECT flusso_id, last(step_index ORDER BY action_no, step_index) AS last_step FROM assignments GROUP BY flusso_id
)
SELECT user_id, flusso_id, n_actions, max_step, last_step, last_start, completed,
       count(*) OVER (PARTITION BY user_id) AS total_flussi
FROM flows JOIN endings USING (flusso_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY local_day DESC, flusso_number DESC) = 1
