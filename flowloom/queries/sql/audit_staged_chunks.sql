WITH counted AS (
    SELECT chunk_id, count(*) AS n, count(DISTINCT s) AS n_distinct FROM staged_actions s GROUP BY chunk_id
)
SELECT chunk_id, coalesce(n, 0) AS stored_rows, coalesce(n_distinct, 0) AS distinct_rows, row_count AS declared_rows,
       CASE WHEN fetched_at IS NULL THEN 'no_entry'
            WHEN source_mark IS DISTINCT FROM 'rum-table-api' THEN 'foreign'
            WHEN stored_rows <> row_count THEN 'count_differs'
            ELSE 'ok' END AS verdict
FROM counted FULL JOIN chunk_manifest USING (chunk_id)
