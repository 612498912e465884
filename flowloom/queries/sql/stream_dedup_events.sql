-- uses: valid_lines
SELECT event_id, version, receipt_id, timezone('UTC', received_at) AS received_at, local_day, max_step
FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY event_id, version ORDER BY received_at, receipt_id) = 1
