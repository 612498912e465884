-- uses: clean_actions
SELECT local_day, action_type, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(DISTINCT action_key) AS action_keys,
       coalesce(sum(duration), 0)::BIGINT AS duration_ms
FROM clean_actions
WHERE start_time IS NOT NULL
GROUP BY local_day, action_type
