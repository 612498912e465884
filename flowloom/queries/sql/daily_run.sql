-- uses: shippable_days, extract_and_build_flows
WITH days AS (
    SELECT local_day, pending, pending AND fetch_status = 'incomplete' AS fetched,
           CASE WHEN fetched THEN coalesce(action_rows, 0) WHEN fetch_status = 'actions' THEN n_actions
                ELSE 0 END AS stored_rows,
           if(fetched, coalesce(n_flussi, 0), n_events) AS sent,
           coalesce(max(local_day) FILTER (pending) OVER (), watermark) AS new_watermark
    FROM shippable_days LEFT JOIN extract_and_build_flows USING (local_day)
)
SELECT local_day, fetched,
       CASE WHEN NOT pending THEN 'skipped' WHEN stored_rows > 0 THEN 'ok' ELSE 'empty' END AS status,
       CASE WHEN pending THEN stored_rows END AS action_rows, CASE WHEN pending THEN sent END AS n_flussi,
       stored_rows > 0 AND local_day < DATE '2026-11-02' - 14 AND local_day <= new_watermark AS pruned
FROM days
