-- uses: extracted_actions, discovered_sessions, day_fetch_status, audit_staged_chunks
WITH unfinished AS (SELECT local_day, start_ms, end_ms FROM day_fetch_status WHERE status = 'incomplete'),
reused AS (
    SELECT DISTINCT local_day, 'staged' AS origin, $source_columns
    FROM unfinished JOIN chunk_manifest USING (start_ms, end_ms) JOIN audit_staged_chunks USING (chunk_id)
    JOIN staged_actions USING (chunk_id) JOIN discovered_sessions USING (local_day, session_id)
    WHERE verdict = 'ok'
),
fetched AS (
    SELECT local_day, 'fetched' AS origin, $source_columns
    FROM extracted_actions JOIN unfinished USING (local_day) ANTI JOIN reused USING (local_day, session_id)
)
SELECT local_day, session_id, origin, count(*) AS action_rows, coalesce(sum(duration), 0)::BIGINT AS duration_ms
FROM (FROM reused UNION ALL FROM fetched)
GROUP BY ALL
