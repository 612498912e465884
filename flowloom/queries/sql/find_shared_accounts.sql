-- uses: assignments, clean_actions
WITH stays AS (
    SELECT user_id, session_id, min(start_time) AS since, max(start_time) AS until
    FROM clean_actions WHERE session_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT user_id, one.session_id, other.session_id AS other_id
    FROM stays one JOIN stays other USING (user_id)
    WHERE one.session_id <> other.session_id AND one.since <= other.until AND other.since <= one.until
),
visited AS (SELECT DISTINCT user_id, flusso_id, session_id FROM assignments),
mixed AS (
    SELECT pairs.user_id, one.flusso_id
    FROM pairs JOIN visited one USING (user_id, session_id)
    JOIN visited other ON other.flusso_id = one.flusso_id AND other.session_id = other_id
)
SELECT user_id, count(*) AS sessions,
       (SELECT count(DISTINCT session_id) FROM pairs WHERE user_id = stays.user_id) AS overlapping_sessions,
       (SELECT count(*) // 2 FROM pairs WHERE user_id = stays.user_id) AS overlapping_pairs,
       (SELECT count(DISTINCT flusso_id) FROM visited WHERE user_id = stays.user_id) AS n_flussi,
       (SELECT count(DISTINCT flusso_id) FROM mixed WHERE user_id = stays.user_id) AS mixed_flussi
FROM stays
GROUP BY user_id
