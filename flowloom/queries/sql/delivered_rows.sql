SELECT *, timezone('Europe/Rome', timezone('UTC', epoch_ms(start_time)))::DATE AS local_day,
       timezone('Europe/Rome', local_day + INTERVAL 30 HOUR) AS settles_at,
       coalesce(trim(user_id, $white_space) <> '', false) AS tagged
FROM raw_actions
