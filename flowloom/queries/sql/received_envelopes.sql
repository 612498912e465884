-- uses: flows
SELECT 'f:' || flusso_id AS event_id, 'funnel-host' AS host, 'funnel-etl' AS source, 'funnel:flusso' AS sourcetype,
       'funnel_history' AS index_name, (block_start * 0.001)::DECIMAL(19, 3) AS time_s, local_day, max_step
FROM flows
