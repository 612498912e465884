-- uses: flows
WITH timed AS (
    SELECT *, hour(timezone('Europe/Rome', timezone('UTC', epoch_ms(block_start))))::INT AS local_hour FROM flows
),
hours AS (SELECT DISTINCT local_day, unnest(range(24))::INT AS local_hour FROM flows)
SELECT local_day, local_hour, count(flusso_id) AS n_flussi, count(*) FILTER (completed) AS completed,
       min(block_start) AS first_block_start, max(block_start) AS last_block_start
FROM hours LEFT JOIN timed USING (local_day, local_hour)
GROUP BY local_day, local_hour
