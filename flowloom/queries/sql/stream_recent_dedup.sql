-- uses: valid_lines
WITH RECURSIVE passed AS (
    SELECT event_id, version, min({stamp: received_at, id: receipt_id}) AS line FROM valid_lines GROUP BY ALL
    UNION ALL
    SELECT event_id, version, min({stamp: received_at, id: receipt_id})
    FROM passed JOIN valid_lines USING (event_id, version)
    WHERE epoch_us(received_at) - epoch_us(line.stamp) >= 48 * 3600000000
    GROUP BY event_id, version
)
SELECT receipt_id, event_id, version, timezone('UTC', received_at) AS received_at, local_day, max_step
FROM valid_lines
WHERE receipt_id IN (SELECT line.id FROM passed)
