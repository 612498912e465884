-- uses: kept_events
SELECT event_id, local_day, event, target, json_extract(event, target) AS page,
       try_cast(json_extract(page, 'elapsedSeconds')::VARCHAR AS DOUBLE) AS elapsed
FROM kept_events, (VALUES ('salva'), ('stampa'), ('firma')) AS targets (target)
