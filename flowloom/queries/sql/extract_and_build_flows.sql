-- uses: extracted_actions, scenario_flows
WITH days AS (
    SELECT local_day, count(*) AS action_rows, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
           count(*) FILTER (NOT tagged) AS untagged_rows
    FROM extracted_actions
    GROUP BY local_day
)
SELECT days.*, count(flusso_id) AS n_flussi, coalesce(sum(n_actions), 0)::BIGINT AS matched_rows,
       count(*) FILTER (max_step >= 6) AS completed, count(*) FILTER (max_step < 6) AS abandoned
FROM days LEFT JOIN (SELECT * FROM scenario_flows WHERE scenario = 'extracted') USING (local_day)
GROUP BY ALL
