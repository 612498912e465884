-- uses: clean_actions, matches, scenario_flow_actions, assignments
WITH fates AS (
    SELECT action_key, user_id,
           CASE WHEN place IN (SELECT place FROM assignments) THEN 'assigned'
                WHEN place IN (SELECT place FROM scenario_flow_actions WHERE scenario = 'usual') THEN 'repeats'
                WHEN place IN (SELECT place FROM matches) THEN 'before_entry'
                ELSE 'unmatched' END AS fate
    FROM clean_actions
    WHERE start_time IS NOT NULL
)
SELECT action_key, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'before_entry') AS before_entry, count(*) FILTER (fate = 'assigned') AS assigned,
       count(*) FILTER (fate = 'repeats') AS repeats
FROM fates
GROUP BY action_key
