WITH announcements AS (
    SELECT session_id, arrived_at AS announced_at, max(user_action_count) AS declared_actions FROM user_sessions
    GROUP BY ALL
),
copies AS (SELECT session_id, arrived_at, dense_rank() OVER (ORDER BY $source_columns) AS action_no FROM raw_actions)
SELECT s.session_id, timezone('UTC', announced_at) AS announced_at, declared_actions,
       count(DISTINCT action_no) AS seen_actions,
       seen_actions >= declared_actions AS is_complete
FROM announcements s
LEFT JOIN copies c ON c.session_id = s.session_id AND abs(epoch_us(arrived_at) - epoch_us(announced_at)) <= 21600000000
GROUP BY s.session_id, s.announced_at, declared_actions
