-- uses: flows, flow_occurrences, session_attributes
WITH occurrences AS (
    SELECT flusso_id, count(*) AS n_occurrences, coalesce(sum(duration), 0) AS occurrence_ms
    FROM flow_occurrences
    GROUP BY flusso_id
)
SELECT 'f:' || f.flusso_id AS event_id, 5 AS version, trim(f.flusso_id, $white_space) AS flusso_id,
       trim(user_id, $white_space) AS user_id, local_day, block_start AS block_start_time, block_end AS block_end_time,
       session_ids, string_split(categorie_beni, ',') AS categories, browser_type, country, city, bounce, n_occurrences,
       n_unique_actions, n_steps, max_step, duration_s AS duration_seconds,
       round_even(occurrence_ms / 10, 0)::BIGINT / 100 AS active_seconds,
       round_even((round(duration_s * 1000) - occurrence_ms) / 10, 0)::BIGINT / 100 AS dead_time_seconds,
       completed, abandoned, request_errors, js_errors AS javascript_errors, total_errors, has_error
FROM flows f JOIN occurrences USING (flusso_id) LEFT JOIN session_attributes USING (local_day, session_id)
