SELECT timezone('Europe/Rome', timezone('UTC', epoch_ms(start_ms)))::DATE AS local_day, query_fingerprint,
       count(*) AS entries,
       sum(row_count)::BIGINT AS declared_rows, max(end_ms) AS high_water_ms,
       timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM (SELECT * EXCLUDE (local_day) FROM day_manifest UNION ALL BY NAME SELECT * FROM chunk_manifest)
WHERE source_mark = 'rum-table-api' AND query_fingerprint IS NOT NULL
GROUP BY ALL
