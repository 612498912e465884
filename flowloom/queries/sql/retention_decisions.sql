-- uses: delivered_rows
WITH days AS (
    SELECT local_day, count(*) AS rows_before, (SELECT max(last_settled_day) FROM ship_watermark) AS watermark
    FROM delivered_rows
    WHERE start_time IS NOT NULL
    GROUP BY local_day
)
SELECT local_day,
       CASE WHEN local_day >= DATE '2026-11-02' - 14 THEN 'recent' WHEN local_day <= watermark THEN 'pruned'
            ELSE 'protected' END
       AS decision,
       rows_before, if(decision = 'pruned', 0, rows_before) AS rows_after
FROM days
