-- uses: dedup_collector_events
SELECT local_day, n_flussi AS ledger_flussi, count(event_id) AS events,
       coalesce(sum(deliveries), 0)::BIGINT AS deliveries,
       count(*) FILTER (version < 5) AS old_version_events,
       CASE WHEN n_flussi IS NULL THEN 'unrecorded' WHEN events = n_flussi THEN 'equal' WHEN events < n_flussi
            THEN 'short' ELSE 'over' END
       AS verdict,
       verdict = 'short' OR old_version_events > 0 AS needs_backfill
FROM dedup_collector_events FULL JOIN ship_ledger USING (local_day)
GROUP BY local_day, n_flussi
