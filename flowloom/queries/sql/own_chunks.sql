SELECT *, timezone('Europe/Rome', timezone('UTC', epoch_ms(start_ms)))::DATE AS local_day
FROM chunk_manifest
WHERE source_mark = 'rum-table-api'
