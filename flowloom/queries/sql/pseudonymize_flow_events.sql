-- uses: flows
WITH hashed AS (
    SELECT *, concat_ws('_', sha1(user_id)[:16], strftime(local_day, '%Y%m%d'), flusso_number) AS id FROM flows
)
SELECT 'f:' || id AS event_id, id AS flusso_id, sha1(trim(user_id, $white_space))[:16] AS user_id, local_day,
       block_start AS block_start_time, max_step
FROM hashed
