-- uses: parse_session_id_list
SELECT session_id, user_id, start_time, end_time, duration,
       CASE WHEN end_time > start_time THEN end_time WHEN duration > 0 THEN start_time + duration
            ELSE start_time + 3600000 END
       AS effective_end,
       timezone('Europe/Rome', timezone('UTC', epoch_ms(start_time)))::DATE AS local_day
FROM user_sessions SEMI JOIN parse_session_id_list USING (session_id)
WHERE trim(user_id, $white_space) <> '' AND start_time < epoch_ms(TIMESTAMPTZ '2026-11-01 00:00:00+01:00')
  AND end_time > epoch_ms(TIMESTAMPTZ '2026-10-07 00:00:00+02:00')
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY start_time, end_time DESC, duration DESC NULLS LAST,
     user_id) = 1
