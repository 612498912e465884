-- From each entry action, a flow moves on to the first later action that the idle limits let it take.
-- uses: matches
WITH RECURSIVE matched AS (
    SELECT place, user_id, local_day, session_id, start_time, bool_or(is_entry) AS opens FROM matches GROUP BY ALL
),
numbered AS MATERIALIZED (
    SELECT *, concat_ws('_', user_id, strftime(local_day, '%Y%m%d'), count(*) FILTER (opens) OVER in_day) AS flusso_id
    FROM matched
    WINDOW in_day AS (PARTITION BY user_id, local_day ORDER BY place)
),
taken AS (
    SELECT flusso_id, place FROM numbered WHERE opens
    UNION ALL
    SELECT later.flusso_id, min(later.place)
    FROM taken JOIN numbered latest USING (place) JOIN numbered later ON later.flusso_id = latest.flusso_id
    WHERE later.place > latest.place AND later.start_time - latest.start_time <= 3600000
      AND (later.session_id IS NOT DISTINCT FROM latest.session_id OR later.start_time - latest.start_time >= 300000)
    GROUP BY later.flusso_id
)
SELECT * FROM taken JOIN matches USING (place)
