-- uses: distinct_actions
SELECT local_day, sum(copies)::BIGINT AS delivered_rows, count(*) AS actions,
       count(*) FILTER (NOT tagged) AS untagged,
       count(*) FILTER (session_id IS NULL) AS no_session,
       count(*) FILTER (coalesce(trim(action_name, $white_space), '') = '') AS no_name,
       count(*) FILTER (end_time IS NULL) AS no_end,
       count(*) FILTER (end_time < start_time) AS ends_before_start,
       count(*) FILTER (duration IS NULL OR duration < 0) AS bad_duration,
       count(*) FILTER (first_arrival >= settles_at) AS late
FROM distinct_actions
GROUP BY local_day
