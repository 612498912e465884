-- uses: assignments, flow_occurrences
WITH marked AS (
    SELECT a.*, seq, trim(a.session_id, $white_space) <> '' AND action_no = min(action_no) OVER on_step AS listed
    FROM assignments a
    JOIN flow_occurrences o
      ON a.flusso_id = o.flusso_id AND a.start_time = o.start_time AND a.session_id IS NOT DISTINCT FROM o.session_id
    WINDOW on_step AS (PARTITION BY a.flusso_id, a.step_index, a.session_id, a.start_time)
)
SELECT flusso_id, step_index, nullif(trim(min(step_label), $white_space), '') AS step_label,
       nullif(trim(min(pagina), $white_space), '') AS pagina, count(*) FILTER (listed) AS action_count,
       min(start_time) AS first_start_time, max(end_time) AS last_end_time,
       coalesce(list({
           'seq': seq, 'session_id': trim(session_id, $white_space), 'start_time': start_time,
           'action_key': nullif(trim(action_key, $white_space), ''),
           'action_type': nullif(trim(action_type, $white_space), ''),
           'duration': duration, 'frontend_time': frontend_time, 'network_time': network_time,
           'server_time': server_time
       } ORDER BY action_no) FILTER (listed), []) AS actions
FROM marked
GROUP BY flusso_id, step_index
