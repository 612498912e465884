-- uses: scenario_flows
WITH per_user AS (
    SELECT local_day, user_id, scenario, [count(*), count(*) FILTER (completed), sum(n_actions)::BIGINT] AS figures
    FROM scenario_flows
    GROUP BY local_day, user_id, scenario
),
sides AS (
    SELECT local_day, coalesce(o.figures, [0, 0, 0]) AS was, coalesce(n.figures, [0, 0, 0]) AS becomes
    FROM (FROM per_user WHERE scenario = 'usual') o
    FULL JOIN (FROM per_user WHERE scenario = 'first_variants') n USING (local_day, user_id)
)
SELECT local_day, sum(was[1])::BIGINT AS old_flussi, sum(becomes[1])::BIGINT AS new_flussi,
       sum(was[2])::BIGINT AS old_completed, sum(becomes[2])::BIGINT AS new_completed,
       sum(was[3])::BIGINT AS old_assignments, sum(becomes[3])::BIGINT AS new_assignments,
       count(*) FILTER (was <> becomes) AS users_affected
FROM sides
GROUP BY local_day
