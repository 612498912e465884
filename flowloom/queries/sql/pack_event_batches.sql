WITH RECURSIVE sized AS (
    SELECT receipt_id, timezone('Europe/Rome', received_at)::DATE AS local_day, strlen(line_text) + 1 AS size
    FROM collector_lines
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY local_day ORDER BY receipt_id) AS n FROM sized),
filled AS (
    SELECT local_day, n, receipt_id, 1 AS batch_no, 1::BIGINT AS held, size AS bytes FROM numbered WHERE n = 1
    UNION ALL
    SELECT local_day, n, receipt_id, batch_no + closes::INT, if(closes, 1, held + 1), if(closes, size, bytes + size)
    FROM (
        SELECT line.*, batch_no, held, bytes, held >= 500 OR bytes + size > 900000 AS closes
        FROM filled JOIN numbered line ON line.local_day = filled.local_day AND line.n = filled.n + 1
    )
)
SELECT local_day, batch_no, min(receipt_id) AS first_receipt_id, max(receipt_id) AS last_receipt_id,
       max(held) AS n_lines,
       max(bytes) AS n_bytes
FROM filled
GROUP BY local_day, batch_no
