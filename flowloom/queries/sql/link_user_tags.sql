-- uses: clean_actions
WITH RECURSIVE pairs AS (SELECT DISTINCT session_id, user_id FROM clean_actions),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM pairs a JOIN pairs b USING (session_id)),
reach AS (
    SELECT user_id, user_id AS reached FROM pairs
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
),
members AS (SELECT user_id, min(reached) AS group_id FROM reach GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_size, count(DISTINCT session_id) AS group_sessions
    FROM members JOIN pairs USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_size, group_sessions FROM members JOIN sizes USING (group_id)
