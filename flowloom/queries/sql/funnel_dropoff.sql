-- uses: assignments
WITH exits AS (
    SELECT user_id, max(step_index) AS max_step, last(action_key ORDER BY action_no) AS last_action_key,
           last(errors ORDER BY action_no) AS last_errors
    FROM assignments
    GROUP BY flusso_id, user_id
    HAVING max_step < 6
)
SELECT max_step, last_action_key, count(*) AS n_flussi, count(DISTINCT user_id) AS users,
       count(*) FILTER (last_errors > 0) AS ended_on_error, count(*) / (SELECT count(*) FROM exits) AS share
FROM exits
GROUP BY max_step, last_action_key
