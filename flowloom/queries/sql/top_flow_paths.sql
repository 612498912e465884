-- uses: assignments
WITH arrivals AS (
    SELECT * FROM assignments
    QUALIFY step_index IS DISTINCT FROM lag(step_index) OVER (PARTITION BY flusso_id ORDER BY action_no, step_index)
),
routes AS (
    SELECT user_id, string_agg(step_index, '>' ORDER BY action_no, step_index) AS path FROM arrivals
    GROUP BY flusso_id, user_id
),
counted AS (SELECT path, count(*) AS n_flussi, count(DISTINCT user_id) AS users FROM routes GROUP BY path)
SELECT (row_number() OVER ranking)::INT AS place, *, n_flussi / sum(n_flussi) OVER () AS share,
       sum(n_flussi) OVER ranking / sum(n_flussi) OVER () AS cumulative_share
FROM counted
WINDOW ranking AS (ORDER BY n_flussi DESC, path)
QUALIFY place <= 50
