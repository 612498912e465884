-- uses: clean_actions
SELECT local_day, action_key, count(*) AS actions, count(*) FILTER (apdex = 'SATISFIED') AS satisfied,
       count(*) FILTER (apdex = 'TOLERATING') AS tolerating, count(*) FILTER (apdex = 'FRUSTRATED') AS frustrated,
       (satisfied + tolerating / 2) / nullif(satisfied + tolerating + frustrated, 0) AS apdex_score,
       count(*) FILTER (errors > 0) AS with_errors
FROM clean_actions
WHERE start_time IS NOT NULL
GROUP BY local_day, action_key
