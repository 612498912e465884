-- uses: kept_events, valid_lines
WITH copies AS (
    SELECT event_id, count(*) AS deliveries, count(DISTINCT line_text) AS distinct_bodies,
           timezone('UTC', min(received_at)) AS first_received_at
    FROM valid_lines
    GROUP BY event_id
)
SELECT event_id, receipt_id, version, local_day, max_step, total_errors, deliveries, distinct_bodies, first_received_at
FROM kept_events JOIN copies USING (event_id)
