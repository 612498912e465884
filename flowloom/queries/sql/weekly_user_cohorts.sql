-- uses: flows, kept_events
WITH known AS (
    SELECT user_id, local_day, max_step FROM flows
    UNION ALL
    SELECT event ->> '$.userId', local_day, max_step FROM kept_events ANTI JOIN flows USING (local_day)
),
attempts AS (
    SELECT trim(user_id, $white_space) AS who, date_trunc('week', local_day)::DATE AS week, max_step >= 6 AS done,
           min(week) OVER (PARTITION BY who) AS cohort_week
    FROM known WHERE who <> ''
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
       (SELECT count(DISTINCT who) FROM attempts WHERE cohort_week = active.cohort_week) AS cohort_users,
       count(DISTINCT who) AS active_users, count(*) AS n_flussi,
       (SELECT count(DISTINCT who) FROM attempts WHERE cohort_week = active.cohort_week AND done AND week <= active.week)
       AS converted_users,
       active_users / (SELECT count(DISTINCT who) FROM attempts WHERE cohort_week = active.cohort_week) AS return_rate
FROM attempts active
GROUP BY cohort_week, week
