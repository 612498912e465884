-- uses: ingest_settled_days, step_catalog, timed_assignments
WITH catalogue AS (SELECT DISTINCT step_index, pagina AS listed_page FROM step_catalog),
paged AS (
    SELECT *, if(step_index IN (5, 6), 'Checkout', listed_page) AS own_page,
           if(bool_or(step_index = 6) OVER (PARTITION BY flusso_id), 'Checkout',
              (SELECT listed_page FROM catalogue WHERE step_index = 6)) IN (own_page, listed_page) AS on_page
    FROM timed_assignments JOIN catalogue USING (step_index)
    WHERE local_day IN (SELECT local_day FROM ingest_settled_days WHERE status = 'ok')
),
led AS (
    SELECT *, on_page AND row_number() OVER (
               PARTITION BY flusso_id, session_id, start_time, on_page ORDER BY step_index, place) = 1 AS counts
    FROM paged
)
SELECT 'f:' || flusso_id AS event_id, local_day, min(start_time) AS block_start_time, max(step_index) AS max_step,
       count(DISTINCT (session_id, start_time)) AS n_occurrences,
       [step.own_page FOR step IN list_sort(list(DISTINCT {step_index: step_index, own_page: own_page}))] AS pages,
       CASE WHEN max_step >= 6
            THEN round_even((max(end_time) FILTER (counts) - min(start_time) FILTER (counts)) / 10, 0)::BIGINT / 100
            END AS salva_elapsed,
       CASE WHEN salva_elapsed IS NOT NULL THEN count(*) FILTER (counts) END AS salva_actions,
       [if(local_day < DATE '2026-10-20', 1, 2)] AS runs
FROM led
GROUP BY flusso_id, local_day
