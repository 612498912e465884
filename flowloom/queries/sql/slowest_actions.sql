-- uses: assignments
WITH ranked AS (
    SELECT 'duration' AS ranking, duration AS ms, * FROM assignments
    UNION ALL
    SELECT 'server', server_time, * FROM assignments
)
SELECT ranking, row_number() OVER by_slowness::INT AS place, flusso_id, step_index, step_label, session_id, action_key,
       action_type, start_time, duration / 1000 AS duration_s, server_time AS server_ms,
       coalesce(request_error_count, 0) AS request_errors, coalesce(javascript_error_count, 0) AS js_errors
FROM ranked
WHERE ms IS NOT NULL
WINDOW by_slowness AS (PARTITION BY ranking ORDER BY ms DESC, flusso_id, step_index, action_no)
QUALIFY row_number() OVER by_slowness <= 20
