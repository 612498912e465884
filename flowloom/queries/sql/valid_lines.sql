-- uses: judged_lines
SELECT *, event ->> '$.eventId' AS event_id, try_cast(event ->> '$.version' AS INT) AS version,
       try_cast(event ->> '$.day' AS DATE) AS local_day, try_cast(event ->> '$.maxStep' AS INT) AS max_step,
       try_cast(event ->> '$.totalErrors' AS BIGINT) AS total_errors,
       try_cast(event ->> '$.completed' AS BOOLEAN) AS completed
FROM judged_lines
WHERE verdict = 'valid'
