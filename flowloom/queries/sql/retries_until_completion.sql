-- uses: flows
WITH numbered AS (
    SELECT *, (1 + count(*) FILTER (completed) OVER earlier)::INT AS run_no
    FROM flows
    WINDOW earlier AS (PARTITION BY user_id ORDER BY local_day,
         flusso_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, run_no, count(*) AS attempts, first(flusso_id ORDER BY local_day, flusso_number) AS first_flusso_id,
       last(flusso_id ORDER BY local_day, flusso_number) AS last_flusso_id,
       last(completed ORDER BY local_day, flusso_number) AS succeeded, count(DISTINCT local_day)::INT AS n_days,
       max(last_start) - min(block_start) AS span_ms
FROM numbered
GROUP BY user_id, run_no
