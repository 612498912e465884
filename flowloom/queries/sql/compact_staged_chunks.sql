-- uses: staged_rows, own_chunks
WITH taken AS (SELECT * FROM staged_rows SEMI JOIN own_chunks USING (chunk_id) WHERE start_time IS NOT NULL),
fed AS (SELECT local_day, count(DISTINCT chunk_id) AS chunks, count(*) AS rows_in FROM taken GROUP BY local_day)
SELECT fed.*, count(*) AS rows_out, count(DISTINCT session_id) AS sessions,
       coalesce(sum(duration), 0)::BIGINT AS duration_ms
FROM fed JOIN (SELECT DISTINCT * EXCLUDE (chunk_id) FROM taken) USING (local_day)
GROUP BY ALL
