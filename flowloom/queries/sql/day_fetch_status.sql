-- uses: own_chunks
WITH days AS (
    SELECT midnight::DATE AS local_day, epoch_ms(timezone('Europe/Rome', midnight)) AS start_ms,
           epoch_ms(timezone('Europe/Rome', midnight + INTERVAL 1 DAY)) AS end_ms
    FROM generate_series(TIMESTAMP '2026-10-05', TIMESTAMP '2026-11-01', INTERVAL 1 DAY) AS series (midnight)
),
covering AS (
    SELECT local_day, bool_or(kind = 'actions') AS has_actions,
           bool_and(row_count = 0) FILTER (kind = 'discovery') AS found_nothing
    FROM day_manifest JOIN days USING (local_day, start_ms, end_ms)
    WHERE source_mark = 'rum-table-api'
    GROUP BY local_day
),
staged AS (SELECT local_day, count(*) AS chunks, sum(row_count)::BIGINT AS declared FROM own_chunks GROUP BY local_day)
SELECT days.*,
       CASE WHEN has_actions THEN 'actions' WHEN found_nothing AND chunks IS NULL THEN 'empty'
            ELSE 'incomplete' END AS status,
       coalesce(chunks, 0) AS staged_chunks, coalesce(declared, 0) AS staged_rows
FROM days LEFT JOIN covering USING (local_day) LEFT JOIN staged USING (local_day)
