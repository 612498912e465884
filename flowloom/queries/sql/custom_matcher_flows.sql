-- A flow climbs to the next step at its first match of that step; until then it keeps only its present step.
-- uses: matches
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER in_day AS turn,
           concat_ws('_', user_id, strftime(local_day, '%Y%m%d'), count(*) FILTER (is_entry) OVER in_day) AS flusso_id
    FROM matches
    WINDOW in_day AS (PARTITION BY user_id, local_day ORDER BY place, step_index)
),
climbs AS (
    SELECT flusso_id, step_index, turn AS since FROM numbered WHERE is_entry
    UNION ALL
    SELECT flusso_id, later.step_index, min(turn)
    FROM climbs JOIN numbered later USING (flusso_id)
    WHERE later.step_index = climbs.step_index + 1 AND turn > since
    GROUP BY flusso_id, later.step_index
),
stays AS (SELECT *, lead(since) OVER (PARTITION BY flusso_id ORDER BY step_index) AS until FROM climbs)
SELECT flusso_id, user_id, min(start_time) AS block_start, count(*) AS n_actions,
       round_even((max(end_time) - min(start_time)) / 10, 0)::BIGINT / 100 AS duration_s,
       round_even(coalesce(sum(duration), 0) / 10, 0)::BIGINT / 100 AS active_s, max(step_index) AS max_step,
       max_step >= 6 AS completed, sum(errors)::BIGINT AS total_errors
FROM numbered JOIN stays USING (flusso_id, step_index)
WHERE turn >= since AND (until IS NULL OR turn < until)
GROUP BY flusso_id, user_id
