-- uses: kept_events, event_targets
WITH reached AS (
    SELECT local_day, count(elapsed) FILTER (target = 'salva') AS n_salva,
           count(elapsed) FILTER (target = 'stampa') AS n_stampa,
           count(elapsed) FILTER (target = 'firma') AS n_firma,
           avg(elapsed) FILTER (target = 'salva') AS mean_salva_elapsed
    FROM event_targets
    GROUP BY local_day
),
totals AS (
    SELECT local_day, count(*) AS events, count(*) FILTER (completed) AS completed,
           coalesce(sum(total_errors), 0)::BIGINT AS total_errors
    FROM kept_events
    GROUP BY local_day
)
SELECT * FROM totals JOIN reached USING (local_day)
