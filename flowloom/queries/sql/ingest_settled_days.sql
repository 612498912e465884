-- uses: shippable_days
WITH days AS (
    SELECT *, coalesce(min(local_day) FILTER (fetch_status = 'incomplete') OVER (), DATE '9999-01-01') AS stop
    FROM shippable_days
    WHERE pending
)
SELECT local_day,
       CASE WHEN local_day = stop THEN 'incomplete' WHEN local_day > stop THEN 'held' WHEN n_actions = 0 THEN 'empty'
            ELSE 'ok' END
       AS status,
       CASE WHEN local_day < stop THEN n_actions END AS action_rows,
       CASE WHEN local_day < stop THEN n_events END AS n_flussi,
       5 AS schema_version, coalesce(max(local_day) FILTER (local_day < stop) OVER (), watermark) AS watermark_after
FROM days
