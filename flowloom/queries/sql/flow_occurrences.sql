-- uses: assignments
WITH leaders AS (
    SELECT *, count(*) OVER (PARTITION BY flusso_id, session_id, start_time) AS n_assignments
    FROM assignments
    QUALIFY row_number() OVER (PARTITION BY flusso_id, session_id, start_time ORDER BY step_index, action_no) = 1
)
SELECT flusso_id,
       row_number() OVER (PARTITION BY flusso_id ORDER BY start_time, step_index, session_id NULLS FIRST)::INT AS seq,
       session_id, start_time, step_index, action_key, end_time, duration, n_assignments
FROM leaders
