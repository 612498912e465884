-- uses: judged_lines, valid_lines
WITH split AS (SELECT *, string_split(event ->> '$.flussoId', '_') AS fields, fields[-2] AS digits FROM valid_lines)
SELECT receipt_id, verdict, event_id, version, local_day, event ->> '$.userId' AS user_id,
       (event ->> '$.blockStartTime')::BIGINT AS block_start_time, max_step, completed,
       (event ->> '$.durationSeconds')::DOUBLE AS duration_seconds,
       (event ->> '$.salva.elapsedSeconds')::DOUBLE AS salva_elapsed,
       json_array_length(event, '$.steps')::INT AS n_steps,
       CASE WHEN len(fields) >= 3 AND regexp_full_match(digits, '\d{8}')
            THEN concat_ws('-', digits[:4], digits[5:6], digits[7:]) END
       AS id_day
FROM split
UNION ALL BY NAME
SELECT receipt_id, verdict FROM judged_lines WHERE verdict <> 'valid'
