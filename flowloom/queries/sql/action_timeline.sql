-- uses: clean_actions
SELECT row_number() OVER (ORDER BY a.place) AS place, user_id, row_number() OVER by_user AS user_place,
       session_id, action_key, start_time, start_time - lag(end_time) OVER by_user AS pause_ms
FROM clean_actions a
WHERE start_time IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY a.place)
