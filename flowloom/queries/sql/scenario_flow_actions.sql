-- Every matched action that lies in a flow, with that flow.
-- uses: scenario_matches
WITH matched AS (
    SELECT scenario, user_id, local_day, scope, place,
           bool_or(is_entry) AS enters, bool_or(is_entry AND can_repeat) AS may_reload
    FROM scenario_matches
    GROUP BY ALL
),
marked AS (
    SELECT *, enters AND NOT (may_reload AND lag(enters, 1, false) OVER in_scope) AS opens
    FROM matched
    WINDOW in_scope AS (PARTITION BY scenario, user_id, scope ORDER BY place)
),
openers AS (
    SELECT scenario, place AS opener, local_day AS flow_day,
           row_number() OVER (PARTITION BY scenario, user_id, local_day ORDER BY place)::INT AS flusso_number,
           concat_ws('_', user_id, strftime(local_day, '%Y%m%d'), flusso_number) AS flusso_id
    FROM marked
    WHERE opens
),
followers AS (
    SELECT scenario, place,
           max(place) FILTER (opens) OVER (PARTITION BY scenario, user_id, scope ORDER BY place) AS opener
    FROM marked
)
SELECT * FROM followers JOIN openers USING (scenario, opener)
