-- uses: lookup_sessions
SELECT local_day, count(*) AS sessions, min(start_time) - 60000 AS window_start,
       max(effective_end) + 60000 AS window_end
FROM lookup_sessions
GROUP BY local_day
