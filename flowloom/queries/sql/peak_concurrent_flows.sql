-- uses: flows
WITH lasting AS (SELECT local_day, block_start, block_end FROM flows WHERE block_end > block_start),
moments AS (SELECT DISTINCT local_day, unnest([block_start, block_end]) AS ms FROM lasting),
levels AS (
    SELECT local_day, ms, count(*) AS n_flussi, count(*) FILTER (block_start <= ms AND ms < block_end) AS n_open,
           lead(ms) OVER (PARTITION BY local_day ORDER BY ms) - ms AS lasts
    FROM moments JOIN lasting USING (local_day)
    GROUP BY local_day, ms
)
SELECT local_day, n_flussi, max(n_open) AS peak_open, first(ms ORDER BY n_open DESC, ms) AS peak_at,
       (sum(lasts) FILTER (n_open > 0))::BIGINT AS busy_ms
FROM levels
GROUP BY local_day, n_flussi
