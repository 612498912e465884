-- uses: judged_lines, lookup_sessions
WITH stored AS (
    SELECT 'raw_actions' AS store, user_id, session_id, start_time FROM raw_actions
    UNION ALL SELECT 'staged_actions', user_id, session_id, start_time FROM staged_actions
    UNION ALL SELECT 'user_sessions', user_id, session_id, start_time FROM user_sessions
    UNION ALL
    SELECT 'collector_lines',
           if(verdict = 'valid', event ->> '$.userId', regexp_extract(line_text, '"userId":"([^"]*)"', 1)), NULL,
           epoch_us(received_at) // 1000
    FROM judged_lines
),
owned AS (
    SELECT *, who IN (SELECT trim(user_id, $white_space) FROM lookup_sessions) AS direct
    FROM (SELECT *, trim(coalesce(user_id, ''), $white_space) AS who FROM stored)
)
SELECT store, timezone('Europe/Rome', timezone('UTC', epoch_ms(start_time)))::DATE AS local_day,
       count(*) AS rows_before, count(*) FILTER (direct) AS erased_direct, count(*) FILTER (linked) AS erased_linked,
       rows_before - erased_direct - erased_linked AS rows_after
FROM (SELECT *, who = '' AND session_id IN (SELECT session_id FROM owned WHERE direct) AS linked FROM owned)
GROUP BY store, local_day
