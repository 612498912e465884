-- uses: extracted_actions
SELECT local_day, session_id, count(*) AS action_rows, min(start_time) AS first_start, max(start_time) AS last_start,
       coalesce(sum(duration), 0)::BIGINT AS duration_ms
FROM extracted_actions
GROUP BY local_day, session_id
