-- uses: assignments, flows
WITH steps AS (
    SELECT flusso_id, step_index, sum(errors) > 0 AS had_error FROM assignments GROUP BY flusso_id, step_index
),
rates AS (
    SELECT step_index, had_error, count(*) AS n_flussi, count(*) FILTER (max_step = step_index) AS stopped_here,
           count(*) FILTER (max_step >= 6) AS completed, stopped_here / n_flussi AS stop_rate
    FROM steps JOIN flows USING (flusso_id)
    GROUP BY step_index, had_error
)
SELECT rates.*, rates.stop_rate / nullif(clean.stop_rate, 0) AS stop_rate_lift
FROM rates LEFT JOIN (FROM rates WHERE NOT had_error) clean USING (step_index)
