-- uses: assignments, flows
WITH openings AS (
    SELECT duration, max_step, (10 * (rank() OVER (ORDER BY duration) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM (SELECT DISTINCT flusso_id, duration FROM assignments WHERE action_no = 1 AND duration >= 0)
    JOIN flows USING (flusso_id)
)
SELECT decile, count(*) AS n_flussi, min(duration) AS min_duration, max(duration) AS max_duration,
       count(*) FILTER (max_step >= 6) AS completed, completed / n_flussi AS completion_rate
FROM openings
GROUP BY decile
